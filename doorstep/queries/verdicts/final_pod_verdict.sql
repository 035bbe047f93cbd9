SELECT row_id, waypoint_id, pod_unqualified, dispute_upheld, in_outage, bug_reported,
       final_pod_result
FROM ({{adjudicate_attempts}})
