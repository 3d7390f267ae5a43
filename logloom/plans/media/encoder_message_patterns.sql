SELECT level, logger_name, regexp_replace(regexp_split_to_array(message, '[\r\n]')[1], '[0-9]+', '#', 'g') AS pattern,
       count(*) AS messages, count(DISTINCT nullif(channel_id, '')) AS channels,
       min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM ingest_encoder_logs WHERE message IS NOT NULL GROUP BY ALL
