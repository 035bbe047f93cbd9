{{ingest_feeds}}
