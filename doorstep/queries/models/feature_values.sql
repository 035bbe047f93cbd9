-- Expects model_rows: attempt_roles with a model and whether that model is fitted on the row.
-- Gives the value of each of the model's features for each of its rows.
WITH named AS (
    SELECT model, fitted, row_id, label, month, map_concat(
        MAP {'reason_code': reason_code, 'late_attempt': late_attempt,
             'too_few_calls': too_few_calls, 'calls_too_close': calls_too_close,
             'call_after_fail': call_after_fail, 'ring_too_short': ring_too_short,
             'no_connected_call': no_connected_call, 'no_standard_call': no_standard_call,
             'no_pod_photo': no_pod_photo, 'reason_' || reason_code: 1},
        IF(region IS NULL, NULL, MAP {concat('region_', region): 1::BIGINT})) AS own
    FROM model_rows
),
known AS (SELECT DISTINCT model, unnest(map_keys(own)) AS feature FROM named WHERE fitted)
SELECT model, fitted, row_id, label, month, feature, coalesce(own[feature], 0)::DOUBLE AS value
FROM named JOIN known USING (model)
