SELECT g.table_name, requestId, batch_id, event_pos, timestamp, routePath, statusCode, durationMs,
       count(*) OVER (PARTITION BY g.table_name, requestId) AS versions
FROM gateway_events g JOIN http_batches USING (batch_id)
WHERE requestId IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY g.table_name, requestId ORDER BY received_at DESC, batch_id DESC,
    event_pos DESC) = 1
