-- The CDN requests that belong to a video session, each once.
SELECT * FROM ingest_cdn
QUALIFY (edge_request_id IS NULL OR record_id = min(record_id) OVER (PARTITION BY edge_request_id))
    AND cmcd_session_id != ''
