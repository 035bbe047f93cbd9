WITH decided AS ({{adjudicate_attempts}}),
visits AS (
    SELECT tracking_id, waypoint_id, min(attempt_date) AS day, min(attempt_datetime) AS moment,
           CASE WHEN max(final_result) = 1 THEN 'confirmed'
                WHEN bool_or(driver_result = 'fake_fail') THEN 'excused'
                WHEN bool_or(driver_result = 'need_to_check') THEN 'open'
                ELSE 'clear' END AS outcome
    FROM decided GROUP BY tracking_id, waypoint_id
),
ordered AS (
    SELECT *, row_number() OVER history AS visit_no, lead(day) OVER history - day AS waited
    FROM visits
    WINDOW history AS (PARTITION BY tracking_id ORDER BY day, moment NULLS LAST, waypoint_id)
),
couriers AS (SELECT tracking_id, count(DISTINCT driver_id) AS drivers FROM decided GROUP BY ALL)
SELECT tracking_id, list(waypoint_id ORDER BY visit_no) AS waypoint_ids,
       list(outcome ORDER BY visit_no) AS outcomes, min(day) AS first_date, max(day) AS last_date,
       drivers, coalesce(sum(waited) FILTER (outcome = 'confirmed'), 0)::BIGINT AS days_lost
FROM ordered JOIN couriers USING (tracking_id)
GROUP BY tracking_id, drivers
