SELECT time_bucket(INTERVAL 1 HOUR, timestamp) AS bucket, waf_action, client_country_iso_code,
       count(*) AS requests, max(timestamp) AS last_seen
FROM (SELECT * FROM waf_log UNION ALL BY NAME SELECT * FROM ingest_waf)
GROUP BY ALL
