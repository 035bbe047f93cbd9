SELECT * FROM attempts
WHERE row_id NOT IN (SELECT row_id FROM attempts WHERE COLUMNS(* EXCLUDE (row_id)) IS NULL)
