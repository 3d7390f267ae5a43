WITH rates AS (
    SELECT channel, lane, timestamp AS metric_time, sum(total) / sum(samples) AS frame_rate
    FROM (
        SELECT DISTINCT label['ChannelId'] AS channel, label['Pipeline'] AS lane, timestamp, total, samples
        FROM encoder_readings WHERE metric_name = 'SourceFrameRate'
    )
    GROUP BY ALL
)
SELECT delivery_id, record_pos, piece_pos, timestamp, channel_id, encoder_pipeline, metric_time, frame_rate
FROM ingest_encoder_logs
LEFT JOIN rates ON channel = channel_id AND lane = encoder_pipeline::VARCHAR
    AND metric_time BETWEEN timestamp - INTERVAL 5 MINUTE AND timestamp
WHERE level = 'error'
QUALIFY row_number() OVER (PARTITION BY delivery_id, record_pos, piece_pos ORDER BY metric_time DESC) = 1
