SELECT a.* REPLACE (
           channel.sales_channel AS sales_channel,
           coalesce(a.count_call_log, 0) AS count_call_log,
           c.late_attempt AS late_attempt, c.too_few_calls AS too_few_calls,
           c.calls_too_close AS calls_too_close, c.call_after_fail AS call_after_fail,
           c.ring_too_short AS ring_too_short, c.no_connected_call AS no_connected_call,
           c.no_standard_call AS no_standard_call, c.no_pod_photo AS no_pod_photo),
       {{driver_type_of_name}} AS driver_type,
       IF(driver_type = '3PLs', 'need_to_check', coalesce(fully_driver_result, result))
           AS driver_result,
       min(attempt_date) OVER (PARTITION BY a.tracking_id) AS first_attempt_date
FROM attempts a
JOIN ({{coerce_types}}) c ON c.row_id = a.row_id
JOIN ({{attribute_channel}}) channel ON channel.row_id = a.row_id
WHERE order_id IS NOT NULL AND waypoint_id IS NOT NULL AND hub_id IS NOT NULL
  AND a.tracking_id IS NOT NULL AND attempt_date IS NOT NULL
