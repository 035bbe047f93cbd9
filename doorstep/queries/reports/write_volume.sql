SELECT 'history' AS output, * EXCLUDE (source_seq) FROM ({{upsert_volume}})
UNION ALL
SELECT 'period', * EXCLUDE (label) FROM ({{slice_volume}})
