SELECT ['host_pop', 'host', 'pop', 'total'][grouping(request_host, pop) + 1] AS level, request_host, pop,
       count(*) AS requests, count(*) FILTER (hit) AS hits, hits / requests AS hit_ratio,
       coalesce(sum(response_content_bytes) FILTER (hit), 0) / nullif(sum(response_content_bytes), 0) AS byte_hit_ratio,
       avg(origin_first_byte_latency) AS mean_origin_ms
FROM (SELECT *, cache_edge_result_type IN ('Hit', 'RefreshHit') AS hit FROM ingest_cdn)
GROUP BY CUBE (request_host, pop)
HAVING count(*) > 0
