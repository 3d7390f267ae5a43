WITH channels AS (
    SELECT map_from_entries(labels)['Channel'] AS channelId, min(map_from_entries(labels)['ChannelId']) AS channel_id
    FROM metric_points WHERE feed = 'packager_metrics' GROUP BY ALL
), happenings AS (
    SELECT channel_id, timestamp, 'encoder' AS feed, level = 'error' AS failed
    FROM ingest_encoder_logs WHERE channel_id != ''
    UNION ALL
    SELECT channel_id, timestamp, feed, statusCode[1] IN ('4', '5')
    FROM packager_requests JOIN channels USING (channelId) WHERE channel_id IS NOT NULL
)
SELECT channel_id, time_bucket(INTERVAL 5 MINUTE, timestamp) AS bucket,
       count(*) FILTER (feed = 'encoder') AS encoder_messages,
       count(*) FILTER (feed = 'encoder' AND failed) AS encoder_errors,
       count(*) FILTER (feed = 'packager_ingress') AS uploads,
       count(*) FILTER (feed = 'packager_ingress' AND failed) AS failed_uploads,
       count(*) FILTER (feed = 'packager_egress') AS plays,
       count(*) FILTER (feed = 'packager_egress' AND failed) AS failed_plays
FROM happenings GROUP BY ALL
