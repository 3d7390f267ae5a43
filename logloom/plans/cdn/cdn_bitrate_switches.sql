WITH steps AS (
    SELECT *, cmcd_encoded_bitrate AS to_bitrate,
           lag(cmcd_encoded_bitrate) OVER (PARTITION BY cmcd_session_id ORDER BY timestamp, record_id) AS from_bitrate
    FROM cdn_player_requests WHERE cmcd_object_type = 'v' AND cmcd_encoded_bitrate IS NOT NULL
)
SELECT from_bitrate, to_bitrate, count(*) AS moves, count(*) FILTER (cmcd_buffer_starvation) AS stalled_moves,
       count(DISTINCT cmcd_session_id) AS sessions, count(*) / sum(count(*)) OVER (PARTITION BY from_bitrate) AS share
FROM steps WHERE from_bitrate IS NOT NULL GROUP BY from_bitrate, to_bitrate
