WITH pairs AS (
    SELECT pair.key, pair.value,
           try_cast(regexp_extract(pair.value, '^(-?[0-9]+(\.[0-9]+)?)[A-Za-z]*$', 1) AS DOUBLE) AS number
    FROM (SELECT unnest(auto_key_value_map) AS pair FROM gateway_events)
)
SELECT key AS message_key, count(*) AS event_count, count(DISTINCT value) AS distinct_values,
       count(number) AS numeric_count, avg(number) AS mean_number, max(number) AS max_number
FROM pairs GROUP BY key
