SELECT first_attempt_date, hub_id, hub_name, sales_channel,
       {{scorecard_counts}}, {{evidence_columns}}
FROM ({{adjudicate_attempts}})
WHERE hub_name IS NOT NULL AND sales_channel IS NOT NULL
GROUP BY ALL
