SELECT table_name, timezone('UTC', instant)::DATE AS event_date, time_column, count(*) AS row_count,
       min(instant) AS first_time, max(instant) AS last_time
FROM (
    SELECT 'logs.waf' AS table_name, 'timestamp' AS time_column, timestamp AS instant FROM waf_log
    UNION ALL SELECT 'raw.cdn', 'arrived_at', arrived_at FROM cdn_records
    UNION ALL SELECT 'raw.http', 'received_at', received_at FROM http_batches
)
WHERE instant BETWEEN TIMESTAMPTZ '2024-02-28 18:30:00+00' AND TIMESTAMPTZ '2024-03-01 06:00:00+00'
GROUP BY ALL
