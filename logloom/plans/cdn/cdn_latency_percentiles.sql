SELECT pop, cache_edge_result_type, len(ms) AS requests, ms[ceil(len(ms) * 50 / 100)::BIGINT] AS p50_ms,
       ms[ceil(len(ms) * 95 / 100)::BIGINT] AS p95_ms, ms[ceil(len(ms) * 99 / 100)::BIGINT] AS p99_ms, ms[-1] AS max_ms
FROM (
    SELECT pop, cache_edge_result_type, list_sort(list(response_time_to_first_byte)) AS ms
    FROM ingest_cdn WHERE response_time_to_first_byte IS NOT NULL GROUP BY ALL
)
