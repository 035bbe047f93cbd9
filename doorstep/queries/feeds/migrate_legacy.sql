SELECT file_name, line_no, attempt_date, count_call_log, pod_photo, no_standard_call, no_pod_photo
FROM ({{validate_feeds}})
