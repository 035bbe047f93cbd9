WITH names AS (
    SELECT driver_id, driver_name, count(row_id) AS attempt_rows,
           count(*) - count(row_id) AS route_rows
    FROM (SELECT driver_id, driver_name, row_id FROM attempts
          UNION ALL SELECT driver_id, driver_name, NULL FROM route_stats)
    WHERE driver_id IS NOT NULL
    GROUP BY ALL
)
SELECT driver_id, driver_name,
       {{driver_type_of_name}} AS report_type, {{sampling_type_of_name}} AS sampling_type,
       report_type <> sampling_type AS conflict, attempt_rows, route_rows
FROM names
