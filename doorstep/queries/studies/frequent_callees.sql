WITH counted AS (
    SELECT callee, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
    FROM attempts WHERE callee IS NOT NULL GROUP BY callee
)
SELECT * FROM counted WHERE estimated_rows >= greatest(5, 0.0005 * total_rows)
