-- The playback requests after their reload, without their undeclared fields.
WITH timed AS (
    SELECT *, date_trunc('millisecond', try_cast(regexp_extract(own_time,
        '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))$') AS TIMESTAMPTZ))
        AS timestamp
    FROM delivered_events WHERE feed = 'packager_egress'
)
SELECT * EXCLUDE (feed), 1 AS transform_version
FROM packager_requests WHERE feed = 'packager_egress' AND timestamp < '2024-02-29 00:00:00+00'
UNION ALL BY NAME
SELECT delivery_id, record_pos, piece_pos, 2 AS transform_version, timestamp,
       try_cast(regexp_extract(top['account'], '^-?\d+$') AS BIGINT) AS account,
       top['channelArn'] AS channelArn, top['channelId'] AS channelId, top['clientIp'] AS clientIp,
       top['domainName'] AS domainName, top['endpointArn'] AS endpointArn, top['endpointId'] AS endpointId,
       top['method'] AS method, try_cast(top['processingTime'] AS DOUBLE) AS processingTime,
       top['protocol'] AS protocol, try_cast(regexp_extract(top['sentBytes'], '^-?\d+$') AS INT) AS sentBytes,
       try_cast(regexp_extract(top['receivedBytes'], '^-?\d+$') AS INT) AS receivedBytes,
       top['statusCode'] AS statusCode, top['userAgent'] AS userAgent,
       coalesce(top['data.requestId'], top['requestId']) AS requestId, top['request'] AS request,
       top['zone'] AS zone, try_cast(regexp_extract(event ->> '$.cache.age', '^-?\d+$') AS INT) AS cache_age,
       if(json_type(event, '$.cache.tiers') = 'ARRAY', [
           if(json_type(tier) IN ('OBJECT', 'ARRAY'), NULL, tier ->> '$')
           FOR tier IN json_extract(event, '$.cache.tiers[*]')], NULL) AS cache_tiers
FROM timed WHERE timestamp >= '2024-02-29 00:00:00+00'
