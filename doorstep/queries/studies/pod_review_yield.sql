WITH counted AS (
    SELECT date_trunc('month', attempt_date)::DATE AS month, region, driver_type, driver_result,
           count(DISTINCT waypoint_id) AS attempts,
           count(DISTINCT waypoint_id) FILTER (pod_sampled = 1) AS reviewed,
           count(DISTINCT waypoint_id) FILTER (pod_unqualified = 1) AS unqualified
    FROM ({{adjudicate_attempts}}) GROUP BY ALL
),
terms AS (
    SELECT *, nullif(reviewed, 0) AS n, unqualified / n AS rate, 1.96::DOUBLE AS z,
           rate + z * z / (2 * n) AS middle,
           z * sqrt(rate * (1 - rate) / n + z * z / (4 * n * n)) AS reach
    FROM counted
)
SELECT * EXCLUDE (n, z, middle, reach),
       IF(rate = 0, 0, (middle - reach) / (1 + z * z / n)) AS rate_low,
       (middle + reach) / (1 + z * z / n) AS rate_high
FROM terms
