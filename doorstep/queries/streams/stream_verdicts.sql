SELECT row_id, waypoint_id, tracking_id, attempt_date, first_attempt_date, driver_result,
       pod_sampled, pod_unqualified, disputed, dispute_upheld, in_outage, bug_reported,
       final_result, final_pod_result
FROM ({{adjudicate_attempts}})
