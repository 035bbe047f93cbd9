WITH lines AS (
    SELECT DISTINCT first_attempt_date, hub_id, hub_name, region
    FROM ({{prepare_attempts}}) WHERE hub_name IS NOT NULL AND region IS NOT NULL
)
SELECT lines.*, volume
FROM lines LEFT JOIN ({{upsert_volume}}) v
  ON v.volume_date = first_attempt_date AND v.hub_id = lines.hub_id
