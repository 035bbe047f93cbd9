SELECT driver_id, driver_name, driver_type, attempt_date, hub_id, hub_name, region,
       {{scorecard_counts}}, {{evidence_columns}}
FROM ({{adjudicate_attempts}})
WHERE driver_id IS NOT NULL AND driver_name IS NOT NULL
  AND hub_name IS NOT NULL AND region IS NOT NULL
GROUP BY ALL
