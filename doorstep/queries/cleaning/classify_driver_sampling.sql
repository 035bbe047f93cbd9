SELECT route_id, driver_name, {{sampling_type_of_name}} AS driver_type FROM route_stats
