-- Typed gateway requests, without their random tag.
WITH events AS (
    SELECT * REPLACE (try_cast(event AS JSON) AS event) FROM route_http_batches WHERE status = 'ok' AND feed = 'gateway'
), opened AS (
    SELECT *, map_from_entries([
        (name, event ->> name) FOR name IN list_distinct(json_keys(event))
        IF json_type(json_extract(event, name)) NOT IN ('OBJECT', 'ARRAY') AND (event ->> name) NOT IN ('-', 'null')
    ]) AS top, [
        split(word, '=')
        FOR word IN split(regexp_replace(coalesce(top['hashmap_message'], ''), '([A-Za-z]+):\s*(\S+)', '\1=\2', 'g'),
            ' ')
        IF len(split(word, '=')) = 2
    ] AS pairs
    FROM events
)
SELECT batch_id, event_pos, table_name,
       [{key: name, value: [pair[2] FOR pair IN pairs IF pair[1] = name][1]}
        FOR name IN list_sort(list_distinct([pair[1] FOR pair IN pairs]))] AS auto_key_value_map,
       top['accountName'] AS accountName, top['asOrganization'] AS asOrganization, top['asn'] AS asn,
       top['city'] AS city, top['clientIP'] AS clientIP, top['colo'] AS colo, top['continent'] AS continent,
       top['country'] AS country, top['deploymentName'] AS deploymentName,
       try_cast(regexp_extract(top['durationMs'], '^-?\d+$') AS INT) AS durationMs,
       top['hashmap_message'] AS hashmap_message, top['instanceId'] AS instanceId, top['latitude'] AS latitude,
       top['logSourceVersion'] AS logSourceVersion, top['longitude'] AS longitude, top['method'] AS method,
       top['metroCode'] AS metroCode, top['operationId'] AS operationId, top['postalCode'] AS postalCode,
       top['projectName'] AS projectName, top['region'] AS region, top['regionCode'] AS regionCode,
       top['requestId'] AS requestId, top['routePath'] AS routePath,
       try_cast(regexp_extract(top['statusCode'], '^\d+$') AS UINTEGER)::BIGINT AS statusCode,
       top['systemRouteName'] AS systemRouteName,
       try_cast(regexp_extract(top['timestamp'], '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d\.\d{3}Z$') AS TIMESTAMPTZ)
           AS timestamp,
       top['timezone'] AS timezone, top['url'] AS url, top['userSub'] AS userSub,
       top['gatewayUserAgent'] AS gatewayUserAgent
FROM opened
WHERE timestamp IS NOT NULL
