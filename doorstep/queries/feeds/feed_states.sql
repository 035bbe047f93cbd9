-- Every record below a header, with its state.
WITH records AS ({{feed_records}})
SELECT r.file_name, r.line_no, r.cells,
       CASE WHEN r.cells IS NULL OR h.cells IS NULL OR len(r.cells) <> len(h.cells) THEN 'malformed'
            WHEN array_to_string(r.cells, '') = '' THEN 'blank'
            ELSE 'ok' END AS state
FROM records r JOIN records h ON h.file_name = r.file_name AND h.is_header
WHERE NOT r.is_header
