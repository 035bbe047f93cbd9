WITH typed AS (
    SELECT * REPLACE (
        IF(regexp_full_match(order_id, '[0-9]{1,18}(\.0)?'),
           try_cast(split_part(order_id, '.', 1) AS BIGINT), NULL) AS order_id,
        IF(regexp_full_match(waypoint_id, '[0-9]{1,18}(\.0)?'),
           try_cast(split_part(waypoint_id, '.', 1) AS BIGINT), NULL) AS waypoint_id,
        IF(regexp_full_match(waypoint_photo_id, '[0-9]{1,18}(\.0)?'),
           try_cast(split_part(waypoint_photo_id, '.', 1) AS BIGINT), NULL) AS waypoint_photo_id,
        IF(regexp_full_match(route_id, '[0-9]{1,18}(\.0)?'),
           try_cast(split_part(route_id, '.', 1) AS BIGINT), NULL) AS route_id,
        IF(regexp_full_match(hub_id, '[0-9]{1,18}(\.0)?'),
           try_cast(split_part(hub_id, '.', 1) AS BIGINT), NULL) AS hub_id,
        IF(regexp_full_match(driver_id, '[0-9]{1,18}(\.0)?'),
           try_cast(split_part(driver_id, '.', 1) AS BIGINT), NULL) AS driver_id,
        IF(regexp_full_match(count_call_log, '[0-9]{1,9}(\.0)?'),
           try_cast(split_part(count_call_log, '.', 1) AS INTEGER), NULL) AS count_call_log,
        IF(regexp_full_match(attempt_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND attempt_date >= '0001',
           try_cast(attempt_date AS DATE), NULL) AS attempt_date,
        IF(strftime(try_cast(attempt_datetime AS TIMESTAMP), '%Y-%m-%d %H:%M:%S')
               = replace(attempt_datetime, 'T', ' ')
           AND length(attempt_datetime) = 19 AND attempt_datetime >= '0001',
           try_cast(attempt_datetime AS TIMESTAMP), NULL) AS attempt_datetime)
    FROM ({{scan_feeds}})
)
SELECT file_name, line_no,
       CASE WHEN state <> 'ok' THEN state
            WHEN order_id IS NULL THEN 'order_id'
            WHEN waypoint_id IS NULL THEN 'waypoint_id'
            WHEN hub_id IS NULL THEN 'hub_id'
            WHEN tracking_id IS NULL THEN 'tracking_id'
            WHEN attempt_date IS NULL THEN 'attempt_date' END AS rejection,
       * EXCLUDE (file_name, line_no, state) REPLACE (
           IF(attempt_date <= DATE '2022-11-11', IF(count_call_log = 0, '1', '0'), no_standard_call)
               AS no_standard_call,
           IF(attempt_date <= DATE '2022-11-11', IF(pod_photo = 'no photo', '1', '0'), no_pod_photo)
               AS no_pod_photo)
FROM typed
