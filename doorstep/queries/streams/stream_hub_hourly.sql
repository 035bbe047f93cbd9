SELECT hub_id, date_trunc('hour', attempt_datetime) AS hour_start,
       count(DISTINCT waypoint_id) AS attempts,
       count(DISTINCT waypoint_id) FILTER (driver_result = 'fake_fail') AS fake_fail_attempts,
       count(DISTINCT waypoint_id) FILTER (driver_result = 'need_to_check') AS undecided_attempts,
       count(DISTINCT driver_id) AS drivers
FROM ({{prepare_attempts}})
WHERE attempt_datetime IS NOT NULL
GROUP BY ALL
