WITH delivered AS (
    SELECT delivery_id, timestamp FROM ingest_waf
    UNION ALL SELECT delivery_id, timestamp FROM ingest_encoder_logs
    UNION ALL SELECT delivery_id, timestamp FROM metric_points
    UNION ALL SELECT delivery_id, timestamp FROM packager_requests
), posted AS (
    SELECT 'gateway' AS feed, batch_id, timestamp FROM gateway_events
    UNION ALL SELECT 'ad', batch_id, timestamp FROM ad_slots WHERE coalesce(creative_pos, 0) = 0
), lags AS (
    SELECT *, epoch_us(received_at) // 1000 - epoch_ms(timestamp) AS ms
    FROM (
        SELECT feed, received_at, timestamp FROM delivered JOIN deliveries USING (delivery_id)
        UNION ALL SELECT feed, received_at, timestamp FROM posted JOIN http_batches USING (batch_id)
    )
)
SELECT feed, time_bucket(INTERVAL 1 HOUR, received_at) AS bucket, count(*) AS events,
       count(*) FILTER (ms < 0) AS clock_ahead, count(*) FILTER (ms > 900000) AS late,
       avg(ms) AS mean_lag_ms, max(ms) AS max_lag_ms
FROM lags GROUP BY ALL
