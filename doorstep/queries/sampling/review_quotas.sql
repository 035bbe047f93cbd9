-- Reviews are dealt out like cards, one per driver and turn, until 11,000 are gone.
WITH backlogs AS (
    SELECT driver_id, tier, count(DISTINCT waypoint_id) AS undecided
    FROM ({{join_driver_risk}}) GROUP BY ALL
),
dealt AS (
    SELECT *, row_number() OVER (ORDER BY turn, tier, undecided DESC, driver_id) AS review_no
    FROM (SELECT *, unnest(range(undecided)) AS turn FROM backlogs)
)
SELECT driver_id, tier, undecided, count(*) FILTER (review_no <= 11000) AS quota
FROM dealt GROUP BY ALL
