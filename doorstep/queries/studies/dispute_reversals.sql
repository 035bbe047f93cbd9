WITH histories AS (
    SELECT waypoint_id, list(outcome ORDER BY sheet_no, row_seq) AS statuses
    FROM ({{scan_manifest}}) WHERE kind = 'dispute' AND waypoint_id IS NOT NULL GROUP BY ALL
),
judged AS (
    SELECT *, list_transform(statuses, lambda status:
                  coalesce(status IN ('Corrected', 'Product xin loại trừ', 'no'), false)) AS upheld
    FROM histories
)
SELECT waypoint_id, len(statuses) AS entries, statuses[1] AS first_status,
       statuses[-1] AS last_status, IF(upheld[-1], 'upheld_later', 'revoked_later') AS direction
FROM judged
WHERE upheld[1] <> upheld[-1]
