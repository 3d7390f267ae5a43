SELECT header, count(*) AS requests,
       count(DISTINCT [h.value FOR h IN http_headers IF h.key = header][1]) AS distinct_values,
       min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM (SELECT *, unnest(list_distinct([h.key FOR h IN http_headers])) AS header FROM waf_log)
GROUP BY header
