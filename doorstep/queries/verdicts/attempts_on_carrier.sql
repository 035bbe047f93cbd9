SELECT row_id, waypoint_id, attempt_datetime,
       IF(substr(callee, 1, 2) IN ('90', '93', '89', '70', '79', '77', '76', '78')
          OR substr(driver_contact, 3, 2) IN ('90', '93', '89', '70', '79', '77', '76', '78'),
          1, 0) AS on_carrier
FROM ({{prepare_attempts}})
