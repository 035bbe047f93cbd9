WITH hub_days AS (
    SELECT first_attempt_date, hub_id, {{scorecard_counts}}
    FROM ({{adjudicate_attempts}}) GROUP BY ALL
)
SELECT first_attempt_date, d.hub_id, total_orders, fake_fail_orders, confirmed_orders, volume,
       {{index_columns}}
FROM hub_days d LEFT JOIN ({{upsert_volume}}) v
  ON v.volume_date = first_attempt_date AND v.hub_id = d.hub_id
