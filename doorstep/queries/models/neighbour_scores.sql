WITH vectors AS (SELECT row_id, role, label, features[2:] AS bits FROM ({{build_features}})),
training AS (
    SELECT bits, count(*) AS copies, sum(label) AS positives
    FROM vectors WHERE role = 'train' GROUP BY bits
),
by_distance AS (
    SELECT asked.bits, round(list_distance(asked.bits, training.bits) ** 2)::INTEGER AS distance,
           sum(copies) AS copies, sum(positives) AS positives
    FROM (SELECT DISTINCT bits FROM vectors WHERE role = 'candidate') asked, training
    GROUP BY ALL
),
within_radius AS (
    SELECT bits, distance AS radius,
           (sum(copies) OVER outward)::BIGINT AS neighbours,
           sum(positives) OVER outward / sum(copies) OVER outward AS score,
           sum(copies) OVER (PARTITION BY bits) AS all_rows
    FROM by_distance
    WINDOW outward AS (PARTITION BY bits ORDER BY distance)
),
nearest AS (
    SELECT * FROM within_radius WHERE neighbours >= least(5, all_rows)
    QUALIFY radius = min(radius) OVER (PARTITION BY bits)
)
SELECT row_id, radius, neighbours, score, (score > 0.5)::INTEGER AS prediction
FROM vectors JOIN nearest USING (bits)
WHERE role = 'candidate'
