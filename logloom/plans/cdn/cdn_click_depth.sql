WITH RECURSIVE views AS (
    SELECT request_host, request_path,
           regexp_extract(request_referer, '^https?://([^/?#]*)(/[^?#]*)', ['host', 'path']) AS referer
    FROM ingest_cdn WHERE request_host IS NOT NULL AND response_content_type LIKE 'text/html%'
), reached(request_host, request_path, depth) USING KEY (request_host, request_path) AS (
    SELECT DISTINCT request_host, '/', 0 FROM views
    UNION ALL
    SELECT DISTINCT v.request_host, v.request_path, r.depth + 1
    FROM reached r
    JOIN views v ON v.request_host = r.request_host AND v.referer.host = r.request_host
        AND v.referer.path = r.request_path
    ANTI JOIN recurring.reached known ON known.request_host = v.request_host AND known.request_path = v.request_path
)
SELECT request_host, request_path, count(*) AS views, depth
FROM views LEFT JOIN reached USING (request_host, request_path) GROUP BY ALL
