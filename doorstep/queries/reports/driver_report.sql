SELECT m.*, volume, {{index_columns}}, province, hub_type
FROM ({{driver_metrics}}) m
LEFT JOIN ({{upsert_volume}}) v ON v.volume_date = m.attempt_date AND v.hub_id = m.hub_id
LEFT JOIN hubs ON hubs.hub_id = m.hub_id
