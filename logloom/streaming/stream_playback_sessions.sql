WITH paused AS (
    SELECT *, epoch_ms(timestamp) - lag(epoch_ms(timestamp)) OVER (PARTITION BY cmcd_session_id ORDER BY timestamp)
               AS pause
    FROM ingest_cdn WHERE cmcd_session_id != ''
), numbered AS (
    SELECT *, count(*) FILTER (pause > 300000) OVER (PARTITION BY cmcd_session_id ORDER BY timestamp) AS spell
    FROM paused
)
SELECT cmcd_session_id, min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*) AS requests,
       count(*) FILTER (cmcd_buffer_starvation) AS stalls,
       coalesce(sum(response_content_bytes), 0)::BIGINT AS bytes_sent
FROM numbered GROUP BY cmcd_session_id, spell
