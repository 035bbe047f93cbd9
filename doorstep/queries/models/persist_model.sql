WITH model_rows AS (
    SELECT *, 0 AS model, unnest([true, false]) AS fitted
    FROM ({{attempt_roles}}) WHERE role = 'train'
)
SELECT label, (log_odds > 0)::INTEGER AS prediction, count(*) AS "rows"
FROM ({{gaussian_scores}})
GROUP BY ALL
