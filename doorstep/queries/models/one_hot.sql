WITH roles AS ({{attempt_roles}}),
known AS (
    SELECT coalesce(list_sort(list_distinct(list(region))), []) AS known_regions,
           coalesce(list_sort(list_distinct(list(reason_code))), []) AS known_codes
    FROM roles WHERE role = 'train'
)
SELECT row_id,
       list_transform(known_regions, lambda known: IF(region = known, 1, 0))::DOUBLE[] AS regions,
       list_transform(known_codes, lambda known: IF(reason_code = known, 1, 0))::DOUBLE[] AS reasons
FROM roles, known
