WITH reviews AS (SELECT * FROM ({{scan_manifest}}) WHERE kind = 'pod' AND waypoint_id IS NOT NULL)
SELECT row_id, waypoint_id,
       (waypoint_id IN (SELECT waypoint_id FROM reviews))::INTEGER AS pod_sampled,
       (waypoint_id IN (SELECT waypoint_id FROM reviews WHERE outcome = 'Unqualified'))::INTEGER
           AS pod_unqualified
FROM ({{prepare_attempts}})
