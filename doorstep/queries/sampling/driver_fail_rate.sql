SELECT driver_id,
       coalesce(sum(fail_waypoints_on_route), 0)::BIGINT AS failed,
       coalesce(sum(success_waypoints_on_route), 0)::BIGINT AS succeeded,
       failed + succeeded AS total,
       failed * 100 / nullif(total, 0) AS fail_percent,
       CASE WHEN fail_percent > 80 THEN 0 WHEN fail_percent >= 30 THEN 1 ELSE 2 END AS tier
FROM route_stats
WHERE driver_id IS NOT NULL AND NOT contains(coalesce(driver_name, ''), 'NEXT')
GROUP BY driver_id
