WITH decided AS ({{adjudicate_attempts}}),
patterns AS (
    SELECT waypoint_id,
           concat(late_attempt, too_few_calls, calls_too_close, call_after_fail, ring_too_short,
                  no_connected_call, no_standard_call, no_pod_photo) AS pattern
    FROM (SELECT waypoint_id, {{criterion_counts}} FROM decided GROUP BY waypoint_id)
),
counted AS (
    SELECT pattern, {{scorecard_counts}} FROM decided JOIN patterns USING (waypoint_id) GROUP BY ALL
)
SELECT pattern, total_attempts AS attempts, fake_fail_attempts, upheld_attempts, confirmed_attempts,
       pod_sampled_attempts, pod_failed_attempts,
       upheld_attempts / nullif(fake_fail_attempts, 0) AS overturn_rate
FROM counted
