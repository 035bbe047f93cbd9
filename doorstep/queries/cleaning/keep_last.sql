SELECT * FROM attempts
QUALIFY row_id = max(row_id) OVER (PARTITION BY order_id, waypoint_id, waypoint_photo_id)
