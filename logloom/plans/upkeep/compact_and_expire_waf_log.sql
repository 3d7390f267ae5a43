SELECT timezone('UTC', timestamp)::DATE AS event_date, sum(copies)::BIGINT AS rows_before,
       if(event_date < DATE '2024-02-28', 0, count(*)) AS rows_after, event_date < DATE '2024-02-28' AS expired
FROM (SELECT *, count(*) AS copies FROM waf_log GROUP BY ALL)
GROUP BY event_date
