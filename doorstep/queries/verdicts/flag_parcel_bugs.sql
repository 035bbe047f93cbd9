SELECT row_id, waypoint_id, by_parcel FROM ({{flag_bug_reports}})
