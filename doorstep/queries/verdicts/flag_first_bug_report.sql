SELECT row_id, waypoint_id, by_form_1 FROM ({{flag_bug_reports}})
