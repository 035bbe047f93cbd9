WITH flagged AS (
    SELECT o.*, tracking_id, route_id FROM ({{flag_outages}}) o JOIN attempts USING (row_id)
),
guarded AS (
    SELECT *, min(in_outage) OVER (PARTITION BY tracking_id) = 0 AS parcel_outside,
           min(in_outage) OVER (PARTITION BY route_id) = 0 AS route_outside
    FROM flagged
),
first_answers AS (
    SELECT * FROM bug_reports WHERE form_no = 1
    QUALIFY row_seq = min(row_seq) OVER (PARTITION BY tracking_id)
),
forms AS (
    SELECT row_id, waypoint_id,
           IF(parcel_outside AND tracking_id IN (
               SELECT tracking_id FROM first_answers WHERE decision = 'accept'), 1, 0) AS by_form_1,
           IF(parcel_outside AND tracking_id IN (
               SELECT tracking_id FROM bug_reports
               WHERE form_no = 2 AND decision = 'accept' AND report_scope = 'Single report'), 1, 0)
               AS by_parcel,
           IF(route_outside AND route_id IN (
               SELECT route_id FROM ({{explode_routes}}) WHERE decision = 'accept'), 1, 0) AS by_route
    FROM guarded
)
SELECT *, greatest(by_form_1, by_parcel, by_route) AS bug_reported FROM forms
