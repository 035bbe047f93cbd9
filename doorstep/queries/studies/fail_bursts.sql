WITH marks AS (
    SELECT driver_id, attempt_datetime, waypoint_id,
           IF(attempt_datetime - INTERVAL 120 SECONDS
              <= lag(attempt_datetime) OVER (PARTITION BY driver_id ORDER BY attempt_datetime), 0, 1)
               AS starts_session
    FROM attempts
    WHERE driver_id IS NOT NULL AND waypoint_id IS NOT NULL AND attempt_datetime IS NOT NULL
),
numbered AS (
    SELECT *, sum(starts_session) OVER (PARTITION BY driver_id ORDER BY attempt_datetime) AS session_no
    FROM marks
)
SELECT driver_id, min(attempt_datetime) AS first_time, max(attempt_datetime) AS last_time,
       count(DISTINCT waypoint_id) AS attempts
FROM numbered
GROUP BY driver_id, session_no
HAVING count(DISTINCT waypoint_id) >= 5
