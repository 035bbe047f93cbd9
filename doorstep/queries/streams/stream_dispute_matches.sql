WITH fake_fails AS (
    SELECT waypoint_id, min(attempt_date) AS attempt_date
    FROM ({{prepare_attempts}}) WHERE driver_result = 'fake_fail' GROUP BY ALL
),
counted AS (
    SELECT waypoint_id, count(*) AS entries FROM ({{scan_manifest}}) WHERE kind = 'dispute' GROUP BY ALL
)
SELECT waypoint_id, attempt_date, entries, status AS first_status,
       IF(status IN ('Corrected', 'Product xin loại trừ', 'no'), 1, 0) AS dispute_upheld
FROM fake_fails JOIN counted USING (waypoint_id) JOIN ({{keep_first}}) USING (waypoint_id)
