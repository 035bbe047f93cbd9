SELECT row_id, driver_name, {{driver_type_of_name}} AS driver_type FROM attempts
