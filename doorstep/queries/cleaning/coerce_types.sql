SELECT row_id,
       (MAP {'1': 1, '1.0': 1, '0': 0, '0.0': 0, '-': 0})[COLUMNS([
           'late_attempt', 'too_few_calls', 'calls_too_close', 'call_after_fail',
           'ring_too_short', 'no_connected_call', 'no_standard_call', 'no_pod_photo'])]
FROM attempts
