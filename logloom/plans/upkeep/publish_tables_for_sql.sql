SELECT log_table, timezone('UTC', timestamp)::DATE AS event_date, timestamp, request_id, status
FROM (
    SELECT 'logs.cdn' AS log_table, timestamp, edge_request_id AS request_id, response_status_code::VARCHAR AS status
    FROM ingest_cdn
    UNION ALL
    SELECT 'logs.waf', timestamp, request_id, waf_responsecodesent
    FROM (SELECT DISTINCT * FROM waf_log) WHERE timestamp >= '2024-02-28 00:00:00+00'
    UNION ALL
    SELECT 'logs.packager_egress', timestamp, requestId, statusCode FROM reloaded_playback_requests
    UNION ALL
    SELECT 'logs.gateway_requests', timestamp, requestId, statusCode::VARCHAR FROM upsert_gateway_requests
)
