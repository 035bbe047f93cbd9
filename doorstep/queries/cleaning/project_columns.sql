SELECT tracking_id, attempt_datetime,
       * EXCLUDE (tracking_id, attempt_datetime, driver_contact, callee, link_to_search_callee)
         RENAME (result AS upstream_result)
FROM attempts
