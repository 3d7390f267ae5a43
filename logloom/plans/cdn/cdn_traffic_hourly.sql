SELECT time_bucket(INTERVAL 1 HOUR, timestamp) AS bucket, request_host, count(*) AS requests,
       coalesce(sum(response_content_bytes), 0)::BIGINT AS bytes_sent,
       count(*) FILTER (response_status_code BETWEEN 400 AND 499) AS client_errors,
       count(*) FILTER (response_status_code BETWEEN 500 AND 599) AS server_errors,
       count(DISTINCT client_ip) AS client_count
FROM ingest_cdn GROUP BY ALL
