WITH written(outputs, naming, amount, day) AS (
    SELECT ['adjudicate_attempts'], 'none', final_result::DOUBLE, attempt_date
    FROM ({{adjudicate_attempts}})
    UNION ALL SELECT ['upsert_volume'], 'none', volume, volume_date FROM ({{upsert_volume}})
    UNION ALL SELECT ['slice_volume'], 'span', volume, volume_date FROM ({{slice_volume}})
    UNION ALL SELECT ['channel_fake_fails'], 'span', parcels, first_attempt_date
              FROM ({{channel_fake_fails}})
    UNION ALL SELECT ['driver_report', 'driver_dashboard'], 'month', confirmed_attempts, attempt_date
              FROM ({{driver_report}})
    UNION ALL SELECT ['hub_report', 'hub_dashboard'], 'month', confirmed_attempts, first_attempt_date
              FROM ({{hub_report}})
    UNION ALL SELECT ['reason_report', 'reason_dashboard'], 'month', confirmed_attempts, attempt_date
              FROM ({{reason_report}})
),
names AS (
    SELECT unnest(['adjudicate_attempts', 'upsert_volume', 'slice_volume', 'channel_fake_fails',
                   'driver_report', 'hub_report', 'reason_report',
                   'driver_dashboard', 'hub_dashboard', 'reason_dashboard']) AS output
)
SELECT output, count(naming) AS row_count, coalesce(sum(amount), 0) AS total,
       min(day) AS first_date, max(day) AS last_date,
       CASE any_value(naming)
           WHEN 'span' THEN strftime(min(day), '%Y_%m') || '_to_' || strftime(max(day), '%Y_%m')
           WHEN 'month' THEN strftime(max(day), '%Y_%m') END AS label
FROM names LEFT JOIN (SELECT unnest(outputs) AS output, * FROM written) USING (output)
GROUP BY output
