SELECT header, count(*) AS requests,
       count(DISTINCT request_header_values[list_position(request_header_names, header)]) AS distinct_values,
       min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM (SELECT *, unnest(list_distinct(request_header_names)) AS header FROM ingest_cdn)
GROUP BY header
