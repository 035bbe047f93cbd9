SELECT * EXCLUDE (fake_fail_waypoints, confirmed_tracking_ids) FROM ({{driver_report}})
