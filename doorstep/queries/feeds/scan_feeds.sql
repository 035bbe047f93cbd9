WITH named AS (
    SELECT file_name, line_no, state,
           map(list(column_name), list(IF(state = 'ok', nullif(cells[position], ''), NULL))) AS cell
    FROM ({{feed_states}}) JOIN ({{feed_positions}}) USING (file_name)
    GROUP BY file_name, line_no, state
)
SELECT file_name, line_no, state,
       cell['order_id'] AS order_id,
       cell['waypoint_id'] AS waypoint_id,
       cell['waypoint_photo_id'] AS waypoint_photo_id,
       cell['tracking_id'] AS tracking_id,
       cell['route_id'] AS route_id,
       cell['attempt_datetime'] AS attempt_datetime,
       cell['attempt_date'] AS attempt_date,
       cell['hub_id'] AS hub_id,
       cell['hub_name'] AS hub_name,
       cell['region'] AS region,
       cell['driver_id'] AS driver_id,
       cell['driver_name'] AS driver_name,
       cell['driver_contact'] AS driver_contact,
       cell['callee'] AS callee,
       cell['reason'] AS reason,
       cell['result'] AS result,
       cell['fully_driver_result'] AS fully_driver_result,
       cell['sales_channel'] AS sales_channel,
       cell['count_call_log'] AS count_call_log,
       cell['pod_photo'] AS pod_photo,
       cell['late_attempt'] AS late_attempt,
       cell['too_few_calls'] AS too_few_calls,
       cell['calls_too_close'] AS calls_too_close,
       cell['call_after_fail'] AS call_after_fail,
       cell['ring_too_short'] AS ring_too_short,
       cell['no_connected_call'] AS no_connected_call,
       cell['no_standard_call'] AS no_standard_call,
       cell['no_pod_photo'] AS no_pod_photo,
       cell['transaction_id'] AS transaction_id,
       cell['reason_no'] AS reason_no,
       cell['link_to_search_callee'] AS link_to_search_callee,
       cell['fail_pod_reason'] AS fail_pod_reason,
       cell['count_valid_call_log'] AS count_valid_call_log,
       cell['shipper_id'] AS shipper_id,
       cell['shipper_name'] AS shipper_name
FROM named
