WITH rated AS (
    SELECT *, count(*) OVER (PARTITION BY client_ip ORDER BY epoch_us(timestamp) RANGE 299999999 PRECEDING) AS rate
    FROM waf_log WHERE client_ip IS NOT NULL
)
SELECT client_ip, count(*) AS requests, count(*) FILTER (waf_action = 'BLOCK') AS blocked,
       max(rate) AS peak_requests, first(timestamp ORDER BY rate DESC, timestamp) AS peak_at
FROM rated GROUP BY client_ip
