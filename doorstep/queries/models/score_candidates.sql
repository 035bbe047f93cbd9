WITH model_rows AS ({{rows_of_one_model}})
SELECT row_id, waypoint_id, driver_id, log_odds, (log_odds > 0)::INTEGER AS prediction
FROM ({{gaussian_scores}}) JOIN attempts USING (row_id)
