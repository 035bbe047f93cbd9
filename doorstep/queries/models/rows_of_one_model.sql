SELECT *, 0 AS model, role = 'train' AS fitted FROM ({{attempt_roles}}) WHERE role IS NOT NULL
