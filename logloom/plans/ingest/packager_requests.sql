-- The packager's playback and upload requests, without their undeclared fields.
SELECT delivery_id, record_pos, piece_pos, feed, iso_time AS timestamp,
       try_cast(regexp_extract(top['account'], '^-?\d+$') AS BIGINT) AS account,
       top['channelArn'] AS channelArn,
       top['channelId'] AS channelId,
       top['clientIp'] AS clientIp,
       top['domainName'] AS domainName,
       if(feed = 'packager_egress', top['endpointArn'], NULL) AS endpointArn,
       if(feed = 'packager_egress', top['endpointId'], NULL) AS endpointId,
       top['method'] AS method,
       try_cast(top['processingTime'] AS DOUBLE) AS processingTime,
       top['protocol'] AS protocol,
       try_cast(regexp_extract(top['sentBytes'], '^-?\d+$') AS INT) AS sentBytes,
       try_cast(regexp_extract(top['receivedBytes'], '^-?\d+$') AS INT) AS receivedBytes,
       top['statusCode'] AS statusCode,
       top['userAgent'] AS userAgent,
       coalesce(top['data.requestId'], top['requestId']) AS requestId,
       top['request'] AS request
FROM delivered_events
WHERE feed IN ('packager_egress', 'packager_ingress') AND iso_time IS NOT NULL AND own_time LIKE '%Z'
