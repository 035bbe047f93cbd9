WITH new_store AS (SELECT * FROM ({{ingest_feeds}}) WHERE origin <> 'store'),
sides AS (
    SELECT attempt_date, order_id, waypoint_id, waypoint_photo_id, result, 'new' AS side
    FROM new_store
    UNION ALL
    SELECT attempt_date, order_id, waypoint_id, waypoint_photo_id, result, 'old'
    FROM attempts WHERE attempt_date IN (SELECT attempt_date FROM new_store)
),
compared AS (
    SELECT attempt_date, order_id, waypoint_id, waypoint_photo_id,
           count(*) FILTER (side = 'old') AS old_rows,
           count(*) FILTER (side = 'new') AS new_rows,
           list_sort(list_distinct(list(IF(side = 'old', result, NULL)))) AS old_results,
           list_sort(list_distinct(list(IF(side = 'new', result, NULL)))) AS new_results
    FROM sides GROUP BY ALL
)
SELECT attempt_date, order_id, waypoint_id, waypoint_photo_id,
       CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed' ELSE 'redecided' END
           AS change,
       old_rows, new_rows, old_results, new_results
FROM compared
WHERE old_rows = 0 OR new_rows = 0 OR old_results <> new_results
