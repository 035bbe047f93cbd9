WITH weekly AS (
    SELECT date_trunc('week', attempt_date)::DATE AS week_start, hub_id, driver_id,
           count(DISTINCT order_id) FILTER (final_result = 1) AS confirmed_orders,
           count(DISTINCT order_id) AS total_orders
    FROM ({{adjudicate_attempts}}) WHERE driver_id IS NOT NULL GROUP BY ALL
)
SELECT week_start, hub_id,
       (row_number() OVER (PARTITION BY week_start, hub_id
                           ORDER BY confirmed_orders DESC, total_orders, driver_id))::INTEGER AS place,
       driver_id, confirmed_orders, total_orders
FROM weekly
WHERE confirmed_orders > 0
QUALIFY place <= 5
