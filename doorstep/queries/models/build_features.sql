SELECT row_id, order_id, waypoint_id, driver_id, attempt_date, role, label, reason_code,
       list_transform(
           [reason_code, late_attempt, too_few_calls, calls_too_close, call_after_fail,
            ring_too_short, no_connected_call, no_standard_call, no_pod_photo],
           lambda number: coalesce(number, 0))::DOUBLE[] || regions || reasons AS features
FROM ({{attempt_roles}}) JOIN ({{one_hot}}) USING (row_id)
WHERE role IS NOT NULL
