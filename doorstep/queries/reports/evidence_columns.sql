list_sort(list_distinct(list(IF(driver_result = 'fake_fail', waypoint_id, NULL))))
    AS fake_fail_waypoints,
list_sort(list_distinct(list(IF(final_result = 1, tracking_id, NULL)))) AS confirmed_tracking_ids
