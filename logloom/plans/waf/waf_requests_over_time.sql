SELECT time_bucket(INTERVAL 5 MINUTE, timestamp) AS bucket, count(*) AS requests
FROM waf_last_two_days GROUP BY ALL ORDER BY ALL
