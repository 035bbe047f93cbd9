WITH stated AS (
    SELECT route_id, count(*) AS lines, sum(fail_waypoints_on_route) AS fails
    FROM route_stats WHERE route_id IS NOT NULL GROUP BY ALL
),
found AS (
    SELECT route_id, count(DISTINCT waypoint_id) AS waypoints
    FROM ({{prepare_attempts}}) WHERE route_id IS NOT NULL GROUP BY ALL
)
SELECT route_id, coalesce(lines, 0) AS stat_rows, coalesce(fails, 0)::BIGINT AS stated_fails,
       coalesce(waypoints, 0) AS stored_fails,
       CASE WHEN stat_rows = 0 THEN 'no_stats' WHEN stored_fails = 0 THEN 'no_attempts'
            WHEN stat_rows > 1 THEN 'repeated_stats' ELSE 'count_differs' END AS problem
FROM stated FULL JOIN found USING (route_id)
WHERE stated_fails <> stored_fails
