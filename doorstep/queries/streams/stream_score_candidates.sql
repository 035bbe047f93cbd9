SELECT row_id, s.waypoint_id, s.driver_id, attempt_date, log_odds, tier
FROM ({{score_candidates}}) s
JOIN ({{driver_fail_rate}}) USING (driver_id)
JOIN attempts USING (row_id)
WHERE prediction = 1
