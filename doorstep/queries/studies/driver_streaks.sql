WITH runs AS (
    SELECT driver_id, attempt_date, waypoint_id,
           attempt_date - (dense_rank() OVER (PARTITION BY driver_id ORDER BY attempt_date))::INTEGER
               AS run
    FROM ({{adjudicate_attempts}}) WHERE final_result = 1 AND driver_id IS NOT NULL
)
SELECT driver_id, min(attempt_date) AS first_date, max(attempt_date) AS last_date,
       count(DISTINCT attempt_date)::INTEGER AS "days",
       count(DISTINCT waypoint_id) AS confirmed_attempts
FROM runs
GROUP BY driver_id, run
HAVING count(DISTINCT attempt_date) >= 2
