SELECT row_id, waypoint_id, driver_id, fail_percent, tier
FROM ({{audit_candidates}}) JOIN ({{driver_fail_rate}}) USING (driver_id)
