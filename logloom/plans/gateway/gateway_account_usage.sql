WITH counted AS (
    SELECT *, timezone('UTC', timestamp)::DATE AS event_date FROM gateway_events
    QUALIFY requestId IS NULL OR row_number() OVER (PARTITION BY requestId ORDER BY timestamp, batch_id, event_pos) = 1
)
SELECT accountName, event_date, count(*) AS requests, coalesce(sum(durationMs), 0)::BIGINT AS total_ms,
       (sum(count(*)) OVER (PARTITION BY accountName, last_day(event_date) ORDER BY event_date))::BIGINT
           AS month_to_date
FROM counted GROUP BY accountName, event_date
