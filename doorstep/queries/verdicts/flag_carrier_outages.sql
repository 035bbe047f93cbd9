SELECT row_id, waypoint_id, on_carrier,
       (row_id IN (SELECT row_id FROM ({{outage_cover}}) WHERE carrier_only))::INTEGER AS in_outage
FROM ({{attempts_on_carrier}})
