WITH reported AS (
    SELECT first_attempt_date AS volume_date, hub_id, count(*) AS lines
    FROM ({{hub_report}}) GROUP BY ALL
),
pairs AS (
    SELECT volume_date, hub_id, volume, coalesce(lines, 0) AS report_rows
    FROM ({{slice_volume}}) FULL JOIN reported USING (volume_date, hub_id)
)
SELECT volume_date, hub_id,
       CASE WHEN report_rows = 0 THEN 'no_attempts' WHEN volume IS NULL THEN 'no_volume'
            WHEN volume = 0 THEN 'zero_volume' WHEN report_rows > 1 THEN 'counted_twice' END
           AS problem,
       volume, report_rows, coalesce(volume, 0) * (1 - report_rows) AS gap
FROM pairs
WHERE problem IS NOT NULL
