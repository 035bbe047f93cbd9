WITH covered AS (SELECT * FROM ({{outage_cover}}) JOIN ({{adjudicate_attempts}}) USING (row_id))
SELECT starts_at, ends_at, carrier_only,
       count(DISTINCT waypoint_id) AS attempts, count(DISTINCT hub_id) AS hubs,
       count(DISTINCT waypoint_id) FILTER (driver_result = 'fake_fail') AS fake_fail_attempts,
       count(DISTINCT waypoint_id) FILTER (
           driver_result = 'fake_fail' AND dispute_upheld = 0 AND bug_reported = 0)
           AS outage_only_attempts
FROM ({{outage_windows}}) LEFT JOIN covered USING (starts_at, ends_at, carrier_only)
GROUP BY ALL
