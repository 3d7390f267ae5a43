SELECT time_bucket(INTERVAL 1 HOUR, arrived_at) AS bucket, count(*) AS records,
       count(*) FILTER (ingest_latency IS NULL) AS clock_ahead, count(*) FILTER (ingest_latency > 60) AS late,
       count(*) FILTER (edge_request_id IS NOT NULL AND record_id > first_id) AS resent,
       avg(ingest_latency) AS mean_latency, max(ingest_latency) AS max_latency
FROM (SELECT *, min(record_id) OVER (PARTITION BY edge_request_id) AS first_id FROM ingest_cdn)
GROUP BY ALL
