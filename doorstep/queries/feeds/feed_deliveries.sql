WITH dated AS (
    SELECT *, arg_min(attempt_date, line_no) FILTER (attempt_date IS NOT NULL) OVER (PARTITION BY file_name) AS feed_day
    FROM (SELECT DISTINCT file_name FROM feed_lines) LEFT JOIN ({{validate_feeds}}) USING (file_name)
)
SELECT file_name, feed_day, count(line_no) - count(rejection) AS accepted, count(rejection) AS rejected,
       count(*) FILTER (rejection IS NULL AND attempt_date <> feed_day) AS accepted_for_other_days
FROM dated
GROUP BY file_name, feed_day
