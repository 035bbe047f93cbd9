WITH kept AS ({{prepare_attempts}}),
volumes AS ({{upsert_volume}})
SELECT 'rows' AS metric, 'input' AS item, count(*) AS value FROM attempts
UNION ALL SELECT 'rows', 'kept', count(*) FROM kept
UNION ALL SELECT 'rows', 'dropped', (SELECT count(*) FROM attempts) - count(*) FROM kept
UNION ALL SELECT 'non_null', * FROM (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM attempts) ON COLUMNS(*))
UNION ALL SELECT 'distinct', 'driver_name', count(DISTINCT driver_name) FROM kept
UNION ALL SELECT 'distinct', 'hub_name', count(DISTINCT hub_name) FROM kept
UNION ALL SELECT 'attempt_date', attempt_date::VARCHAR, count(*) FROM kept GROUP BY attempt_date
UNION ALL SELECT 'driver_type', driver_type, count(*) FROM kept GROUP BY driver_type
UNION ALL SELECT 'driver_result', driver_result, count(*) FROM kept
          WHERE driver_result IS NOT NULL GROUP BY driver_result
UNION ALL SELECT 'latest_volume', volume_date::VARCHAR, count(*) FROM volumes
          WHERE volume_date = (SELECT max(volume_date) FROM volumes) GROUP BY volume_date
