WITH clients AS (
    SELECT waf_webaclid, time_bucket(INTERVAL 1 HOUR, timestamp) AS bucket, client_ip, count(*) AS n
    FROM waf_log WHERE waf_action = 'BLOCK' GROUP BY ALL
), hours AS (
    SELECT waf_webaclid, bucket, sum(n)::BIGINT AS blocked,
           first(client_ip ORDER BY client_ip IS NULL, n DESC, client_ip) AS top_client_ip
    FROM clients GROUP BY ALL
), compared AS (
    SELECT *, (
        SELECT coalesce(sum(blocked), 0) / 24 FROM hours earlier
        WHERE earlier.waf_webaclid IS NOT DISTINCT FROM hours.waf_webaclid
          AND earlier.bucket < hours.bucket AND earlier.bucket >= hours.bucket - INTERVAL 24 HOUR) AS baseline
    FROM hours
)
SELECT waf_webaclid, bucket, blocked, baseline, blocked / nullif(baseline, 0) AS ratio, top_client_ip FROM compared
