WITH kept AS ({{prepare_attempts}}),
unmatched AS (
    SELECT kind AS source, waypoint_id::VARCHAR AS claimed_id FROM ({{scan_manifest}})
    WHERE waypoint_id NOT IN (SELECT waypoint_id FROM kept)
    UNION ALL
    SELECT 'parcel', tracking_id FROM bug_reports
    WHERE (form_no = 1 OR (form_no = 2 AND report_scope = 'Single report'))
      AND tracking_id NOT IN (SELECT tracking_id FROM kept)
    UNION ALL
    SELECT 'route', route_id::VARCHAR FROM ({{explode_routes}})
    WHERE route_id NOT IN (SELECT route_id FROM kept WHERE route_id IS NOT NULL)
)
SELECT source, claimed_id, count(*) AS claims FROM unmatched WHERE claimed_id IS NOT NULL GROUP BY ALL
