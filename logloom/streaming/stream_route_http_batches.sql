SELECT feed, outcome, count(*) AS row_count, max(timestamp) AS last_time
FROM (
    SELECT 'gateway' AS feed, 'stored' AS outcome, timestamp FROM gateway_events
    UNION ALL SELECT 'ad', 'stored', timestamp FROM ad_slots
    UNION ALL SELECT feed, reason, NULL
    FROM quarantine_rejects
    JOIN (SELECT DISTINCT batch_id, feed FROM route_http_batches)
        ON source = 'http_batches' AND source_id = batch_id::VARCHAR
)
GROUP BY ALL
