WITH RECURSIVE nodes AS (
    SELECT batch_id, event_pos, '' AS path, 0 AS depth, try_cast(event AS JSON) AS node
    FROM route_http_batches WHERE status = 'ok'
    UNION ALL
    SELECT batch_id, event_pos,
           CASE WHEN depth = 0 THEN child.key WHEN json_type(node) = 'OBJECT' THEN nodes.path || '.' || child.key
                ELSE nodes.path || '[' || child.key || ']' END,
           depth + 1, child.value
    FROM nodes, json_each(node) AS child
    WHERE depth < 10 AND json_type(node) IN ('OBJECT', 'ARRAY')
)
SELECT batch_id, event_pos, path,
       CASE WHEN json_type(node) = 'VARCHAR' THEN 'string'
            WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(coalesce(json_type(node), 'null')) END AS kind,
       if(kind = 'number', NULL, node ->> '$') AS text_value,
       if(kind = 'number', try_cast(node AS DOUBLE), NULL) AS number_value
FROM nodes
WHERE depth = 10 OR depth > 0 AND (kind NOT IN ('object', 'array') OR node::VARCHAR IN ('{}', '[]'))
