SELECT cmcd_session_id, min(timestamp) AS started_at, max(timestamp) AS ended_at,
       first(cmcd_content_id ORDER BY cmcd_content_id IS NULL, timestamp, record_id) AS content_id,
       count(*) AS requests, coalesce(sum(response_content_bytes), 0)::BIGINT AS bytes_sent,
       count(*) FILTER (cmcd_buffer_starvation) AS stalls,
       avg(cmcd_encoded_bitrate) FILTER (cmcd_object_type = 'v') AS mean_bitrate,
       epoch_ms(min(timestamp) FILTER (cmcd_object_type = 'v')) - epoch_ms(started_at) AS startup_ms
FROM cdn_player_requests GROUP BY cmcd_session_id
