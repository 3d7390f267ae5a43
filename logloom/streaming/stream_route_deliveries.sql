SELECT feed, outcome, count(*) AS row_count, max(timestamp) AS last_time
FROM (
    SELECT 'waf' AS feed, 'stored' AS outcome, timestamp FROM ingest_waf
    UNION ALL SELECT 'encoder', 'stored', timestamp FROM ingest_encoder_logs
    UNION ALL SELECT feed, 'stored', timestamp FROM metric_points
    UNION ALL SELECT feed, 'stored', timestamp FROM packager_requests
    UNION ALL SELECT feed, reason, NULL
    FROM quarantine_rejects JOIN deliveries ON source = 'deliveries' AND source_id = delivery_id::VARCHAR
)
GROUP BY ALL
