SELECT route_id, driver_id,
       coalesce(fail_waypoints_on_route, 0) * 100
           / nullif(coalesce(fail_waypoints_on_route, 0) + coalesce(success_waypoints_on_route, 0), 0)
           AS fail_percent,
       CASE WHEN fail_percent > 80 THEN 0 WHEN fail_percent >= 30 THEN 1 ELSE 2 END AS tier
FROM route_stats
