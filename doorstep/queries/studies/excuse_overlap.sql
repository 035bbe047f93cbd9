WITH fake_fails AS (
    SELECT date_trunc('month', attempt_date)::DATE AS month, hub_id, waypoint_id,
           max(dispute_upheld) AS dispute_upheld, max(in_outage) AS in_outage,
           max(bug_reported) AS bug_reported
    FROM ({{adjudicate_attempts}}) WHERE driver_result = 'fake_fail' GROUP BY ALL
)
SELECT month, hub_id, dispute_upheld, in_outage, bug_reported, count(*) AS attempts,
       count(*) / sum(count(*)) OVER (PARTITION BY month, hub_id) AS share
FROM fake_fails
GROUP BY month, hub_id, dispute_upheld, in_outage, bug_reported
