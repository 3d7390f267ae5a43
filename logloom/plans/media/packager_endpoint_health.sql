SELECT channelId, endpointId, time_bucket(INTERVAL 1 HOUR, timestamp) AS bucket, count(*) AS requests,
       count(*) FILTER (statusCode LIKE '4%') AS client_errors, count(*) FILTER (statusCode LIKE '5%') AS server_errors,
       coalesce(sum(sentBytes), 0)::BIGINT AS sent_bytes, count(DISTINCT clientIp) AS viewers,
       avg(processingTime) AS mean_seconds, max(processingTime) AS max_seconds
FROM packager_requests WHERE feed = 'packager_egress' GROUP BY ALL
