WITH numbered AS (
    SELECT row_id, row_number() OVER (
        ORDER BY attempt_date, attempt_datetime NULLS LAST, order_id, waypoint_id,
                 waypoint_photo_id NULLS LAST, row_id) AS position
    FROM ({{prepare_attempts}})
    WHERE result IS DISTINCT FROM 'need_to_check'
)
SELECT *, IF(position <= 500000, 'train', 'test') AS split FROM numbered
