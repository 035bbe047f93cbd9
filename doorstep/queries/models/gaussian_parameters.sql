-- Expects model_rows, as feature_values does.
WITH training AS (SELECT * FROM ({{feature_values}}) WHERE fitted),
overall AS (
    SELECT model, max(spread) AS widest, max(all_rows) AS all_rows
    FROM (SELECT model, var_pop(value) AS spread, count(*) AS all_rows
          FROM training GROUP BY model, feature)
    GROUP BY model
)
SELECT model, label, feature, count(*) AS class_rows, count(*) / all_rows AS prior,
       avg(value) AS mean, var_pop(value) + 1e-9 * widest AS variance
FROM training JOIN overall USING (model)
GROUP BY model, label, feature, all_rows, widest
HAVING count(*) < all_rows AND widest > 0
