WITH lines AS MATERIALIZED (
    SELECT 'hub' AS report, * FROM ({{hub_metrics}})
    UNION ALL BY NAME
    SELECT 'driver' AS report, * FROM ({{driver_metrics}})
    UNION ALL BY NAME
    SELECT 'channel' AS report, * FROM ({{channel_metrics}})
),
ids AS (
    SELECT *, 'fake_fail_waypoints' AS list, unnest(fake_fail_waypoints) AS waypoint_id FROM lines
    UNION ALL BY NAME
    SELECT *, 'confirmed_tracking_ids' AS list, unnest(confirmed_tracking_ids) AS tracking_id FROM lines
)
SELECT report, first_attempt_date, hub_id, hub_name, region, driver_id, driver_name, driver_type,
       attempt_date, sales_channel, list, waypoint_id, tracking_id
FROM ids
