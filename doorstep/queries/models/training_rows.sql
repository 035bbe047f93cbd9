SELECT row_id, waypoint_id, result, label FROM ({{attempt_roles}}) WHERE role = 'train'
