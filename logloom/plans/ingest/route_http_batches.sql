WITH routed AS (
    SELECT b.batch_id, b.table_name, r.transform_name, r.feed, b.body, try_cast(b.body AS JSON) AS posted,
           CASE WHEN r.feed IS NULL THEN 'unrouted'
               WHEN json_type(posted) IS DISTINCT FROM 'ARRAY' THEN 'bad_body' END AS fault
    FROM http_batches b
    LEFT JOIN feed_routes r ON r.table_name = b.table_name
        AND if(coalesce(b.transform_name, '') = '', r.is_default, r.transform_name = b.transform_name)
    QUALIFY row_number() OVER (PARTITION BY b.batch_id ORDER BY r.route_id) = 1
)
SELECT batch_id, (place - 1)::INT AS event_pos, table_name, transform_name, feed,
       if(json_type(element) = 'OBJECT', 'ok', 'bad_json') AS status, coalesce(element::VARCHAR, 'null') AS event
FROM routed, unnest(posted -> '$[*]') WITH ORDINALITY AS listed(element, place)
WHERE fault IS NULL
UNION ALL
SELECT batch_id, NULL, table_name, transform_name, feed, fault, body FROM routed WHERE fault IS NOT NULL
