WITH monthly AS (
    SELECT *, date_trunc('month', first_attempt_date)::DATE AS month
    FROM ({{adjudicate_attempts}}) WHERE region IS NOT NULL
)
SELECT CASE WHEN region IS NULL THEN 'network' WHEN hub_id IS NULL THEN 'region' ELSE 'hub' END
           AS level,
       month, region, hub_id, {{scorecard_counts}}
FROM monthly
GROUP BY month, ROLLUP (region, hub_id)
