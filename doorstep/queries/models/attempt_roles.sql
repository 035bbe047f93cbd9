-- Decided attempts with their reason code, their role if they have one, and their label.
SELECT *,
       CASE WHEN result IS DISTINCT FROM 'need_to_check' THEN 'train'
            WHEN driver_type <> 'fulltime' THEN 'candidate' END AS role,
       IF(role = 'train', final_result, NULL) AS label,
       date_trunc('month', attempt_date)::DATE AS month,
       ((order_id % 5 + 5) % 5)::INTEGER AS fold
FROM ({{adjudicate_attempts}}) JOIN ({{encode_reason}}) USING (row_id)
