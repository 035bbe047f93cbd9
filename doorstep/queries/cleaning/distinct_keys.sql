SELECT DISTINCT tracking_id FROM attempts WHERE tracking_id IS NOT NULL
