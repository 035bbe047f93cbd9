WITH hours AS (
    SELECT date_trunc('hour', attempt_datetime) AS hour_start, on_carrier,
           count(DISTINCT waypoint_id) AS attempts,
           count(DISTINCT waypoint_id) FILTER (no_connected_call = 1) AS unconnected,
           count(DISTINCT waypoint_id) FILTER (in_outage = 1) AS covered
    FROM ({{prepare_attempts}}) JOIN ({{flag_outages}}) USING (row_id, waypoint_id)
    WHERE attempt_datetime IS NOT NULL
    GROUP BY ALL
),
usual AS (SELECT on_carrier, sum(unconnected) / sum(attempts) AS usual_share FROM hours GROUP BY ALL)
SELECT *, attempts >= 8 AND unconnected / attempts >= usual_share + 0.3 AS suspect,
       suspect AND covered = 0 AS unlisted
FROM hours JOIN usual USING (on_carrier)
