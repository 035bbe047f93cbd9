SELECT row_id, driver_type, result, fully_driver_result, driver_result FROM ({{prepare_attempts}})
