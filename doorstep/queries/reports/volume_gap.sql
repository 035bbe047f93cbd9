WITH sums AS (
    SELECT (SELECT coalesce(sum(volume), 0) FROM ({{slice_volume}})) AS period_volume,
           (SELECT coalesce(sum(volume), 0) FROM ({{hub_report}})) AS reported_volume
)
SELECT *, period_volume - reported_volume AS gap FROM sums
