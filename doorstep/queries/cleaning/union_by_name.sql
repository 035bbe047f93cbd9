SELECT * FROM hub_volume UNION ALL BY NAME SELECT * FROM channel_volume
