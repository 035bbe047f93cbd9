{{criterion_counts}},
count(DISTINCT waypoint_id) AS total_attempts,
count(DISTINCT order_id) AS total_orders,
count(DISTINCT waypoint_id) FILTER (driver_result = 'fake_fail') AS fake_fail_attempts,
count(DISTINCT order_id) FILTER (driver_result = 'fake_fail') AS fake_fail_orders,
count(DISTINCT waypoint_id) FILTER (disputed = 1) AS disputed_attempts,
count(DISTINCT order_id) FILTER (disputed = 1) AS disputed_orders,
count(DISTINCT waypoint_id) FILTER (dispute_upheld = 1 AND driver_result = 'fake_fail')
    AS upheld_attempts,
count(DISTINCT order_id) FILTER (dispute_upheld = 1 AND driver_result = 'fake_fail')
    AS upheld_orders,
count(DISTINCT waypoint_id) FILTER (in_outage = 1 AND driver_result = 'fake_fail')
    AS outage_attempts,
count(DISTINCT order_id) FILTER (in_outage = 1 AND driver_result = 'fake_fail')
    AS outage_orders,
count(DISTINCT waypoint_id) FILTER (bug_reported = 1 AND driver_result = 'fake_fail')
    AS bug_attempts,
count(DISTINCT order_id) FILTER (bug_reported = 1 AND driver_result = 'fake_fail')
    AS bug_orders,
count(DISTINCT waypoint_id) FILTER (pod_sampled = 1) AS pod_sampled_attempts,
count(DISTINCT order_id) FILTER (pod_sampled = 1) AS pod_sampled_orders,
count(DISTINCT waypoint_id) FILTER (pod_unqualified = 1) AS pod_failed_attempts,
count(DISTINCT order_id) FILTER (final_pod_result = 1) AS pod_failed_orders,
count(DISTINCT waypoint_id) FILTER (final_result = 1) AS confirmed_attempts,
count(DISTINCT order_id) FILTER (final_result = 1) AS confirmed_orders
