CASE WHEN volume IS NULL OR fake_fail_orders = 0 THEN 0
     WHEN volume <> 0 THEN fake_fail_orders / volume END AS original_index,
CASE WHEN volume IS NULL OR confirmed_orders = 0 THEN 0
     WHEN volume <> 0 THEN confirmed_orders / volume END AS actual_index
