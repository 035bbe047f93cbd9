SELECT first_attempt_date, hub_id, hub_name, region, {{scorecard_counts}}, {{evidence_columns}}
FROM ({{adjudicate_attempts}})
WHERE hub_name IS NOT NULL AND region IS NOT NULL
GROUP BY ALL
