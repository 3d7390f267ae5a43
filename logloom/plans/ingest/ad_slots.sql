-- One row per creative of each ad event with a valid time, or one without a creative if it has none.
WITH events AS (
    SELECT batch_id, event_pos, try_cast(event AS JSON) AS ad, ad -> '$.avail.creativeAds[*]' AS creatives,
           date_trunc('millisecond', try_cast(regexp_extract(
               ad ->> '$.eventTimestamp', '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?Z$') AS TIMESTAMPTZ))
               AS timestamp
    FROM route_http_batches WHERE status = 'ok' AND feed = 'ad'
)
SELECT batch_id, event_pos, place::INT AS creative_pos, timestamp, ad, creatives[place + 1] AS creative
FROM events, unnest(if(len(creatives) > 0, range(len(creatives)), [NULL])) AS listed(place)
WHERE timestamp IS NOT NULL
