SELECT row_id, waypoint_id, driver_result, dispute_upheld, in_outage, bug_reported, final_result
FROM ({{adjudicate_attempts}})
