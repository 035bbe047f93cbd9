SELECT row_id, coalesce(count_call_log, 0) AS count_call_log FROM attempts
