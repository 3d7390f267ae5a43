WITH requests AS (
    SELECT DISTINCT replace(feed, 'packager_', '') AS direction, channelId AS channel, requestId, timestamp,
           if(feed = 'packager_egress', sentBytes, receivedBytes) AS bytes
    FROM packager_requests
), points AS (
    SELECT DISTINCT if(metric_name = 'ServedBytes', 'egress', 'ingress') AS direction,
           map_from_entries(labels)['Channel'] AS channel, timestamp,
           map_from_entries(value)['count'] AS n, map_from_entries(value)['sum'] AS bytes
    FROM metric_points WHERE feed = 'packager_metrics' AND metric_name IN ('ServedBytes', 'TakenBytes')
), logged AS (
    SELECT direction, channel, time_bucket(INTERVAL 1 MINUTE, timestamp) AS bucket, count(*) AS n, sum(bytes) AS bytes
    FROM requests GROUP BY ALL
), counted AS (
    SELECT direction, channel, time_bucket(INTERVAL 1 MINUTE, timestamp) AS bucket, sum(n) AS n, sum(bytes) AS bytes
    FROM points GROUP BY ALL
)
SELECT direction, channel, bucket, coalesce(logged.n, 0) AS logged_requests,
       coalesce(logged.bytes, 0)::BIGINT AS logged_bytes,
       coalesce(counted.n, 0) AS metric_requests, coalesce(counted.bytes, 0) AS metric_bytes,
       ['logs_short', 'match', 'metrics_short'][2 + sign(logged_requests - metric_requests)] AS status
FROM logged FULL JOIN counted USING (direction, channel, bucket)
WHERE channel IS NOT NULL
