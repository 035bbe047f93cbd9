count(DISTINCT waypoint_id) FILTER (late_attempt = 1) AS late_attempt,
count(DISTINCT waypoint_id) FILTER (too_few_calls = 1) AS too_few_calls,
count(DISTINCT waypoint_id) FILTER (calls_too_close = 1) AS calls_too_close,
count(DISTINCT waypoint_id) FILTER (call_after_fail = 1) AS call_after_fail,
count(DISTINCT waypoint_id) FILTER (ring_too_short = 1) AS ring_too_short,
count(DISTINCT waypoint_id) FILTER (no_connected_call = 1) AS no_connected_call,
count(DISTINCT waypoint_id) FILTER (no_standard_call = 1) AS no_standard_call,
count(DISTINCT waypoint_id) FILTER (no_pod_photo = 1) AS no_pod_photo
