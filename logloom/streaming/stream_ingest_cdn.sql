SELECT * FROM ingest_cdn
