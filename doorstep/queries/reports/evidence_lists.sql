SELECT first_attempt_date, hub_id, hub_name, region, fake_fail_waypoints, confirmed_tracking_ids
FROM ({{hub_metrics}})
