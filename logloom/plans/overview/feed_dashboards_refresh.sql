WITH cdn AS (SELECT *, time_bucket(INTERVAL 1 HOUR, timestamp) AS hour FROM ingest_cdn),
     messages AS (SELECT *, time_bucket(INTERVAL 1 HOUR, timestamp) AS hour FROM ingest_encoder_logs),
     readings AS (SELECT *, time_bucket(INTERVAL 1 HOUR, timestamp) AS hour FROM encoder_readings),
     packager AS (SELECT *, time_bucket(INTERVAL 1 HOUR, timestamp) AS hour FROM packager_requests),
     plays AS (SELECT * FROM packager WHERE feed = 'packager_egress'),
     uploads AS (SELECT * FROM packager WHERE feed = 'packager_ingress'),
     api AS (SELECT *, time_bucket(INTERVAL 1 HOUR, timestamp) AS hour FROM gateway_events),
     ads AS (SELECT *, time_bucket(INTERVAL 1 HOUR, timestamp) AS hour FROM ingest_ad_avails
             WHERE coalesce(creative_pos, 0) = 0),
     panels(dashboard, panel, bucket, label, value) AS (
    SELECT 'cdn', 'requests_by_status', hour, left(response_status_code::VARCHAR, 1) || 'xx', count(*)::DOUBLE
        FROM cdn GROUP BY ALL
    UNION ALL SELECT 'cdn', 'bytes_sent', hour, NULL, coalesce(sum(response_content_bytes), 0) FROM cdn GROUP BY ALL
    UNION ALL SELECT 'cdn', 'cache_hit_ratio', hour, NULL,
        count(*) FILTER (cache_edge_result_type IN ('Hit', 'RefreshHit')) / count(*) FROM cdn GROUP BY ALL
    UNION ALL SELECT 'cdn', 'stall_ratio', hour, NULL, count(*) FILTER (cmcd_buffer_starvation) / count(*)
        FROM cdn WHERE cmcd_session_id != '' GROUP BY ALL
    UNION ALL SELECT 'cdn', 'mean_first_byte_ms_by_pop', NULL, pop, avg(response_time_to_first_byte)
        FROM cdn GROUP BY ALL
    UNION ALL SELECT 'cdn', 'requests_by_country', NULL, client_country_iso_code, count(*) FROM cdn GROUP BY ALL
    UNION ALL SELECT 'encoder', 'messages_by_level', hour, level, count(*) FROM messages GROUP BY ALL
    UNION ALL SELECT 'encoder', 'errors_by_channel', NULL, channel_id, count(*)
        FROM messages WHERE level = 'error' GROUP BY ALL
    UNION ALL SELECT 'encoder', 'mean_by_metric', hour, metric_name, sum(total) / sum(samples)
        FROM readings GROUP BY ALL
    UNION ALL SELECT 'packager', 'plays_by_status', hour, left(statusCode, 1) || 'xx', count(*) FROM plays GROUP BY ALL
    UNION ALL SELECT 'packager', 'mean_processing_seconds', hour, NULL, avg(processingTime) FROM plays GROUP BY ALL
    UNION ALL SELECT 'packager', 'sent_bytes_by_channel', NULL, channelId, sum(sentBytes) FROM plays GROUP BY ALL
    UNION ALL SELECT 'packager', 'uploads_by_status', hour, left(statusCode, 1) || 'xx', count(*)
        FROM uploads GROUP BY ALL
    UNION ALL SELECT 'packager', 'received_bytes_by_channel', NULL, channelId, sum(receivedBytes)
        FROM uploads GROUP BY ALL
    UNION ALL SELECT 'gateway', 'requests_by_status', hour, left(statusCode::VARCHAR, 1) || 'xx', count(*)
        FROM api GROUP BY ALL
    UNION ALL SELECT 'gateway', 'mean_duration_ms_by_route', NULL, routePath, avg(durationMs) FROM api GROUP BY ALL
    UNION ALL SELECT 'gateway', 'requests_by_country', NULL, country, count(*) FROM api GROUP BY ALL
    UNION ALL SELECT 'ad', 'events_by_type', hour, eventType, count(*) FROM ads GROUP BY ALL
    UNION ALL SELECT 'ad', 'fill_rate_by_session_type', hour, sessionType,
    sum(filledDuration) / sum(originAvailDuration)
        FROM ads WHERE originAvailDuration > 0 AND filledDuration IS NOT NULL GROUP BY ALL
    UNION ALL SELECT 'ad', 'mean_drift_ms_by_origin', NULL, originId, avg(driftMillisecondsAtAvailStart)
        FROM ads GROUP BY ALL
)
SELECT * FROM panels WHERE value IS NOT NULL
