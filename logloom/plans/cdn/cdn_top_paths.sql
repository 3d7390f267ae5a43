WITH paths AS (
    SELECT request_host, request_path, count(*) AS requests,
           coalesce(sum(response_content_bytes), 0)::BIGINT AS bytes_sent
    FROM ingest_cdn WHERE request_host IS NOT NULL GROUP BY ALL
)
SELECT request_host, (row_number() OVER (PARTITION BY request_host ORDER BY bytes_sent DESC, request_path))::INT
           AS rank,
       request_path, requests, bytes_sent,
       bytes_sent / nullif(sum(bytes_sent) OVER (PARTITION BY request_host), 0) AS byte_share
FROM paths QUALIFY rank <= 10
