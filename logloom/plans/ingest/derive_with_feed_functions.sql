WITH derived AS (
    SELECT batch_id, event_pos,
           if(statusCode BETWEEN 100 AND 599, left(statusCode::VARCHAR, 1) || 'xx', 'other') AS status_class,
           if(url LIKE '%://%', lower(regexp_split_to_array(substr(url, strpos(url, '://') + 3), '[/:?#]')[1]), NULL)
               AS api_host,
           coalesce(routePath, 'unmatched') AS routePath
    FROM gateway_events
)
SELECT *, api_host || ' ' || routePath || ' ' || status_class AS label FROM derived
