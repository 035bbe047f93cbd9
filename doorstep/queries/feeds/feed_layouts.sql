WITH headers AS (
    SELECT file_name, unnest(cells) AS header, generate_subscripts(cells, 1) AS position
    FROM ({{feed_records}}) WHERE is_header
),
filled AS (
    SELECT file_name, position, count(*) FILTER (cell <> '') AS filled_cells
    FROM (
        SELECT file_name, unnest(cells) AS cell, generate_subscripts(cells, 1) AS position
        FROM ({{feed_states}}) WHERE state = 'ok'
    )
    GROUP BY ALL
),
listed AS (
    SELECT * FROM ({{feed_positions}}) FULL JOIN headers USING (file_name, position)
)
SELECT file_name, column_name, position::INTEGER AS position, header,
       coalesce(filled_cells, 0) AS filled_cells,
       CASE WHEN column_name IS NULL THEN 'unused'
            WHEN position IS NULL THEN 'absent'
            WHEN coalesce(filled_cells, 0) = 0 THEN 'empty'
            ELSE 'filled' END AS state
FROM listed LEFT JOIN filled USING (file_name, position)
