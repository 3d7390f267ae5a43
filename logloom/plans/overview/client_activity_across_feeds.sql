SELECT client_ip, count(*) FILTER (feed = 'cdn') AS cdn_requests, count(*) FILTER (feed = 'waf') AS waf_requests,
       count(*) FILTER (action = 'BLOCK') AS waf_blocked, count(*) FILTER (feed = 'gateway') AS gateway_requests,
       count(*) FILTER (feed = 'packager') AS packager_requests, count(DISTINCT feed)::INT AS feeds,
       min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM (
    SELECT 'waf' AS feed, client_ip, timestamp, waf_action AS action FROM waf_log
    UNION ALL SELECT 'cdn', client_ip, timestamp, NULL FROM ingest_cdn
    UNION ALL SELECT 'gateway', clientIP, timestamp, NULL FROM gateway_events
    UNION ALL SELECT 'packager', clientIp, timestamp, NULL FROM packager_requests WHERE feed = 'packager_egress'
)
WHERE client_ip IS NOT NULL
GROUP BY client_ip
