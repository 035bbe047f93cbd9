WITH latest AS (
    SELECT d.*, prediction
    FROM ({{score_candidates}}) s JOIN ({{adjudicate_attempts}}) d ON d.row_id = s.row_id
    QUALIFY d.row_id = max(d.row_id) OVER (PARTITION BY d.waypoint_id)
),
rated AS (
    SELECT *, pod_sampled + dispute_upheld + in_outage + bug_reported = 0 AS is_unchecked,
           coalesce(avg(IF(pod_sampled = 1, pod_unqualified, NULL)) OVER (PARTITION BY prediction, tier),
                    avg(IF(pod_sampled = 1, pod_unqualified, NULL)) OVER ()) AS rate
    FROM latest LEFT JOIN ({{driver_fail_rate}}) USING (driver_id)
)
SELECT date_trunc('month', attempt_date)::DATE AS month, hub_id, count(*) AS undecided,
       count(*) FILTER (pod_sampled = 1) AS reviewed, count(*) FILTER (final_pod_result = 1) AS found,
       count(*) FILTER (is_unchecked) AS unchecked,
       IF(bool_or(is_unchecked), sum(rate) FILTER (is_unchecked), 0) AS estimated_hidden
FROM rated
GROUP BY ALL
