WITH RECURSIVE accounts AS (SELECT * FROM ({{prepare_attempts}}) WHERE driver_id IS NOT NULL),
phones AS (
    SELECT DISTINCT driver_id, driver_contact FROM accounts
    WHERE regexp_full_match(driver_contact, '[0-9]{9,}')
),
links AS (
    SELECT DISTINCT a.driver_id AS one, b.driver_id AS other
    FROM phones a JOIN phones b USING (driver_contact)
),
reached(driver_id, member) AS (
    SELECT DISTINCT driver_id, driver_id FROM accounts
    UNION
    SELECT driver_id, other FROM reached JOIN links ON one = member
),
grouped AS (
    SELECT driver_id, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL
),
fakes AS (
    SELECT group_id,
           count(DISTINCT waypoint_id) FILTER (driver_result = 'fake_fail') AS group_fake_fails
    FROM accounts JOIN grouped USING (driver_id) GROUP BY ALL
)
SELECT driver_id, group_id, group_size, group_fake_fails FROM grouped JOIN fakes USING (group_id)
