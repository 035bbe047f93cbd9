{{upsert_volume}}
