SELECT row_id, waypoint_id, driver_id, driver_type
FROM ({{prepare_attempts}})
WHERE result = 'need_to_check' AND driver_type <> 'fulltime'
