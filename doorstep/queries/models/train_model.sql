WITH model_rows AS ({{rows_of_one_model}})
SELECT * EXCLUDE (model) FROM ({{gaussian_parameters}})
