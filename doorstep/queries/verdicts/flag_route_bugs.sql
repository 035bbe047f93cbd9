SELECT row_id, waypoint_id, by_route FROM ({{flag_bug_reports}})
