SELECT * FROM attempts ORDER BY attempt_datetime NULLS LAST, row_id
