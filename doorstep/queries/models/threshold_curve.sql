SELECT threshold::INTEGER AS threshold,
       count(*) FILTER (log_odds > threshold) AS flagged,
       count(*) FILTER (log_odds > threshold AND label = 1) AS true_positives,
       avg(label) FILTER (log_odds > threshold) AS "precision",
       avg((log_odds > threshold)::INTEGER) FILTER (label = 1) AS recall,
       avg((log_odds > threshold)::INTEGER) FILTER (label = 0) AS false_positive_rate
FROM range(-20, 21) thresholds(threshold) LEFT JOIN ({{out_of_fold_scores}}) ON true
GROUP BY thresholds.threshold
