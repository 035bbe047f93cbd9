SELECT row_id, substr(callee, 1, 2) AS callee_prefix, substr(driver_contact, 3, 2) AS contact_prefix
FROM attempts
