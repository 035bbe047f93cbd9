SELECT * EXCLUDE (confirmed_orders, actual_index) FROM ({{fake_fail_index}})
