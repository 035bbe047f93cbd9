WITH model_rows AS ({{rows_of_one_model}}),
feature_rows AS ({{feature_values}}),
trained AS (
    SELECT feature, avg(value) AS train_mean, stddev_pop(value) AS train_stddev
    FROM feature_rows WHERE fitted GROUP BY ALL
),
scored AS (
    SELECT month, feature, count(*) AS candidates, avg(value) AS candidate_mean
    FROM feature_rows WHERE NOT fitted GROUP BY ALL
)
SELECT *, (candidate_mean - train_mean) / nullif(train_stddev, 0) AS shift
FROM scored JOIN trained USING (feature)
