-- Every attempt with every window that excuses it.
SELECT row_id, starts_at, ends_at, carrier_only
FROM ({{attempts_on_carrier}}) JOIN ({{outage_windows}})
  ON attempt_datetime BETWEEN starts_at AND ends_at
WHERE on_carrier = 1 OR NOT carrier_only
