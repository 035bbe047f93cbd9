SELECT row_id, tracking_id, attempt_date, first_attempt_date FROM ({{prepare_attempts}})
