SELECT routePath, method, timezone('UTC', timestamp)::DATE AS event_date, count(*) AS requests,
       count(*) FILTER (statusCode = 429) AS throttled,
       count(*) FILTER (statusCode BETWEEN 500 AND 599) AS server_errors,
       server_errors / requests AS error_rate, count(DISTINCT userSub) AS users,
       list(durationMs ORDER BY durationMs NULLS LAST)[ceil(95 * count(durationMs) / 100)::BIGINT] AS p95_ms
FROM gateway_events GROUP BY routePath, method, event_date
