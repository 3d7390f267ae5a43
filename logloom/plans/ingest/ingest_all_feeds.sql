SELECT feed, timezone('UTC', timestamp)::DATE AS event_date, count(*) AS row_count,
       min(timestamp) AS first_time, max(timestamp) AS last_time
FROM (
    SELECT 'cdn' AS feed, timestamp FROM ingest_cdn
    UNION ALL SELECT 'waf', timestamp FROM ingest_waf
    UNION ALL SELECT 'encoder', timestamp FROM ingest_encoder_logs
    UNION ALL SELECT feed, timestamp FROM metric_points
    UNION ALL SELECT feed, timestamp FROM packager_requests
    UNION ALL SELECT 'gateway', timestamp FROM gateway_events
    UNION ALL SELECT 'ad', timestamp FROM ad_slots
)
GROUP BY ALL
