SELECT DISTINCT [h.value FOR h IN http_headers IF h.key = 'host'][1] AS host
FROM waf_last_two_days ORDER BY host NULLS LAST LIMIT 100
