SELECT waypoint_id, outcome AS status, row_seq, sheet_no
FROM ({{scan_manifest}})
WHERE kind = 'dispute'
QUALIFY row_number() OVER (PARTITION BY waypoint_id ORDER BY sheet_no, row_seq) = 1
