WITH errors AS (
    SELECT DISTINCT channel_id, timestamp, encoder_pipeline, logger_name, message
    FROM ingest_encoder_logs WHERE level = 'error' AND channel_id != ''
), paused AS (
    SELECT *, epoch_ms(timestamp) - lag(epoch_ms(timestamp)) OVER (PARTITION BY channel_id ORDER BY timestamp) AS pause
    FROM errors
), numbered AS (
    SELECT *, count(*) FILTER (pause > 120000) OVER (PARTITION BY channel_id ORDER BY timestamp) AS incident FROM paused
)
SELECT channel_id, min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*) AS errors,
       count(DISTINCT encoder_pipeline) AS lanes, first(message ORDER BY timestamp, message NULLS LAST) AS first_message
FROM numbered GROUP BY channel_id, incident
