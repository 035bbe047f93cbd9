SELECT first_attempt_date, hub_id, total_orders, volume,
       CASE WHEN volume IS NULL THEN 0 WHEN volume <> 0 THEN total_orders / volume END AS fail_index
FROM ({{fake_fail_index}})
