WITH events AS (SELECT table_name, requestId, timestamp, routePath, statusCode, durationMs FROM gateway_events)
SELECT DISTINCT * FROM events WHERE requestId IS NOT NULL
UNION ALL
SELECT * FROM events WHERE requestId IS NULL
