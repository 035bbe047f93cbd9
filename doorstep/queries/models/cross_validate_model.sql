WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY fold ORDER BY log_odds)
              + (count(*) OVER (PARTITION BY fold, log_odds) - 1) / 2 AS middle_rank
    FROM ({{out_of_fold_scores}})
)
SELECT fold, count(*) AS test_rows,
       avg(((log_odds > 0) = (label = 1))::INTEGER) AS accuracy,
       avg(label) FILTER (log_odds > 0) AS "precision",
       avg((log_odds > 0)::INTEGER) FILTER (label = 1) AS recall,
       (sum(middle_rank * label) - sum(label) * (sum(label) + 1) / 2)
           / nullif(sum(label) * sum(1 - label), 0) AS auc
FROM ranked
GROUP BY fold
