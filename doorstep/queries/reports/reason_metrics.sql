SELECT attempt_date, region, hub_name, driver_type, driver_result, reason,
       count(DISTINCT waypoint_id) AS total_attempts,
       count(DISTINCT waypoint_id) FILTER (disputed = 1) AS disputed_attempts,
       count(DISTINCT waypoint_id) FILTER (dispute_upheld = 1) AS upheld_attempts,
       count(DISTINCT waypoint_id) FILTER (in_outage = 1) AS outage_attempts,
       count(DISTINCT waypoint_id) FILTER (bug_reported = 1) AS bug_attempts,
       count(DISTINCT waypoint_id) FILTER (pod_sampled = 1) AS pod_sampled_attempts,
       count(DISTINCT waypoint_id) FILTER (pod_unqualified = 1) AS pod_failed_attempts,
       {{criterion_counts}},
       count(DISTINCT waypoint_id) FILTER (final_result = 1) AS confirmed_attempts
FROM ({{adjudicate_attempts}})
WHERE region IS NOT NULL AND hub_name IS NOT NULL
  AND driver_result IS NOT NULL AND reason IS NOT NULL
GROUP BY ALL
