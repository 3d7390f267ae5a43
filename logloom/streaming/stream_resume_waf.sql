SELECT * FROM ingest_waf
