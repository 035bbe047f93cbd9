SELECT lines.* EXCLUDE (volume), province, hub_type
FROM ({{join_volume}}) lines LEFT JOIN hubs ON hubs.hub_id = lines.hub_id
