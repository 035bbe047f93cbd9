SELECT route_id, route_date, driver_id, driver_name, fail_waypoints_on_route,
       success_waypoints_on_route
FROM route_stats
