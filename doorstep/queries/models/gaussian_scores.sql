-- Expects model_rows, as feature_values does. Scores the rows that a model is not fitted on.
WITH parameters AS ({{gaussian_parameters}})
SELECT v.model, row_id, v.label,
       ln(any_value(one.prior)) - ln(any_value(zero.prior)) + list_sum(list(
           (-ln(2 * pi() * one.variance) / 2 - (value - one.mean) ** 2 / (2 * one.variance))
           - (-ln(2 * pi() * zero.variance) / 2 - (value - zero.mean) ** 2 / (2 * zero.variance))
           ORDER BY v.feature)) AS log_odds,
       any_value(one.class_rows + zero.class_rows) AS train_rows
FROM ({{feature_values}}) v
JOIN parameters one ON (one.model, one.feature, one.label) = (v.model, v.feature, 1)
JOIN parameters zero ON (zero.model, zero.feature, zero.label) = (v.model, v.feature, 0)
WHERE NOT fitted
GROUP BY v.model, row_id, v.label
