WITH model_rows AS (
    SELECT *, fold <> model AS fitted
    FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS model FROM ({{attempt_roles}}) WHERE role = 'train')
)
SELECT model AS fold, label, log_odds FROM ({{gaussian_scores}})
