WITH hub_days AS (
    SELECT hub_id, first_attempt_date, confirmed_orders, volume, actual_index
    FROM ({{fake_fail_index}}) WHERE volume > 0
),
compared AS (
    SELECT *,
           (SELECT sum(confirmed_orders) / sum(volume) FROM hub_days other
            WHERE other.hub_id = d.hub_id
              AND d.first_attempt_date - other.first_attempt_date BETWEEN 0 AND 6) AS index_7d,
           (SELECT IF(count(*) >= 7, median(actual_index), NULL) FROM hub_days other
            WHERE other.hub_id = d.hub_id
              AND d.first_attempt_date - other.first_attempt_date BETWEEN 1 AND 28) AS baseline
    FROM hub_days d
)
SELECT *, actual_index / nullif(baseline, 0) AS lift FROM compared
