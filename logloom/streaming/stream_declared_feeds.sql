WITH routed AS (
    SELECT b.batch_id, try_cast(b.body AS JSON) AS posted,
           r.feed = 'gateway'
               OR b.table_name = 'live.gateway' AND coalesce(r.transform_name, b.transform_name) = 'gateway_retired'
               AS taken
    FROM http_batches b
    LEFT JOIN feed_routes r ON r.table_name = b.table_name
        AND if(coalesce(b.transform_name, '') = '', r.is_default, r.transform_name = b.transform_name)
    QUALIFY row_number() OVER (PARTITION BY b.batch_id ORDER BY r.route_id) = 1
), policies AS (
    SELECT batch_id, (place - 1)::INT AS event_pos, [
        if(json_type(found) IN ('OBJECT', 'ARRAY'), NULL, nullif(nullif(found ->> '$', '-'), 'null'))
        FOR found IN json_extract(element, [
            '$.timestamp', '$.requestId', '$.context.policies[1].name', '$.context.plan.seats'])] AS texts
    FROM routed, unnest(posted -> '$[*]') WITH ORDINALITY AS listed(element, place)
    WHERE taken AND json_type(posted) = 'ARRAY'
), flows AS (
    SELECT *, [
        if(json_type(found) IN ('OBJECT', 'ARRAY'), NULL, found ->> '$')
        FOR found IN json_extract(event, ['$.requestId', '$.httpRequest.headers[0].value', '$.value.sum'])] AS texts
    FROM delivered_events WHERE feed = 'flow_logs'
), events AS (
    SELECT 'policy' AS feed, batch_id AS source_id, event_pos AS record_pos, NULL::INT AS piece_pos,
           try_cast(regexp_extract(texts[1], '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d\.\d{3}Z$') AS TIMESTAMPTZ)
               AS timestamp,
           texts[2] AS request_id, texts[3] AS detail, texts[4] AS amount
    FROM policies
    UNION ALL
    SELECT feed, delivery_id, record_pos, piece_pos, envelope_time, texts[1], texts[2], texts[3] FROM flows
)
SELECT * REPLACE (try_cast(regexp_extract(amount, '^-?[\d.]+([eE][+-]?\d+)?$') AS DOUBLE) AS amount)
FROM events WHERE timestamp IS NOT NULL
