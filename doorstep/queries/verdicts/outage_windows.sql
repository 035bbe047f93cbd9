SELECT starts_at, ends_at, coalesce(carrier_only, false) AS carrier_only
FROM outages WHERE starts_at <= ends_at
UNION
VALUES (TIMESTAMP '2022-09-28 12:00:00', TIMESTAMP '2022-09-29 23:59:00', false),
       (TIMESTAMP '2022-10-05 16:30:00', TIMESTAMP '2022-10-05 23:59:00', false),
       (TIMESTAMP '2022-10-24 06:00:00', TIMESTAMP '2022-10-24 23:59:00', true),
       (TIMESTAMP '2023-01-04 15:00:00', TIMESTAMP '2023-01-04 23:59:00', true)
