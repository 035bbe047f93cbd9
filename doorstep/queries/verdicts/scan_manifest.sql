WITH sheet_rows AS (
    SELECT 'pod' AS kind, sheet_url, NULL::BIGINT AS row_seq, waypoint_id, verdict AS outcome
    FROM pod_reviews
    UNION ALL
    SELECT 'dispute', sheet_url, row_seq, waypoint_id, status FROM disputes
)
SELECT kind, sheet_no, row_seq, waypoint_id, outcome
FROM sheet_rows JOIN ({{listed_sheets}}) USING (kind, sheet_url)
WHERE waypoint_id IS NOT NULL OR outcome IS NOT NULL
