-- Every feed line with its unquoted cells, which are null unless it is one valid record.
WITH marked AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header FROM feed_lines
),
texts AS (
    SELECT *, IF(is_header AND starts_with(line, chr(65279)), substr(line, 2), line) AS record
    FROM marked
)
SELECT file_name, line_no, is_header,
       CASE WHEN regexp_full_match(record || ',', '(("([^"]|"")*"|[^",\r\n]*),)+') THEN
           list_transform(
               regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
               lambda cell: IF(starts_with(cell, '"'),
                               replace(substr(cell, 2, length(cell) - 2), '""', '"'), cell))
       END AS cells
FROM texts
