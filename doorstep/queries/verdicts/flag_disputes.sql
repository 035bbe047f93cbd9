SELECT row_id, waypoint_id,
       (sheet_no IS NOT NULL)::INTEGER AS disputed,
       IF(status IN ('Corrected', 'Product xin loại trừ', 'no'), 1, 0) AS dispute_upheld
FROM ({{prepare_attempts}}) LEFT JOIN ({{keep_first}}) USING (waypoint_id)
