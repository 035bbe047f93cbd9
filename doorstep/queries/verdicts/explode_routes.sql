WITH pieces AS (
    SELECT row_seq, decision, trim(unnest(string_split(route_ids, ';')), ' ') AS piece
    FROM bug_reports WHERE form_no = 2 AND report_scope = 'Route report'
)
SELECT DISTINCT row_seq, decision, try_cast(piece AS BIGINT) AS route_id
FROM pieces WHERE regexp_full_match(piece, '[0-9]{1,18}')
