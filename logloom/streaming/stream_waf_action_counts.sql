SELECT time_bucket(INTERVAL 1 HOUR, timestamp) AS window_start, window_start + INTERVAL 1 HOUR AS window_end,
       waf_action, count(*) AS requests
FROM waf_log GROUP BY ALL
