SELECT time_bucket(INTERVAL 1 HOUR, timestamp) AS bucket, waf_action, count(*) AS requests
FROM waf_last_two_days GROUP BY ALL ORDER BY ALL
