WITH waf AS (
    SELECT *, count(*) OVER (PARTITION BY request_id) AS n FROM waf_log WHERE request_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY timestamp, waf_action NULLS LAST) = 1
), cdn AS (
    SELECT *, edge_request_id AS request_id, count(*) OVER (PARTITION BY edge_request_id) AS n
    FROM ingest_cdn WHERE edge_request_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY edge_request_id ORDER BY record_id) = 1
)
SELECT request_id, CASE WHEN cdn.n IS NULL THEN 'waf' WHEN waf.n IS NULL THEN 'cdn' ELSE 'both' END AS seen_in,
       coalesce(waf.n, 0) AS waf_rows, coalesce(cdn.n, 0) AS cdn_rows, waf_action, response_status_code, pop,
       response_content_bytes, epoch_us(cdn.timestamp) // 1000 - epoch_us(waf.timestamp) // 1000 AS gap_ms
FROM waf FULL JOIN cdn USING (request_id)
