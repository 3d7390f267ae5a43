SELECT asn, country, count(*) AS requests, count(DISTINCT r.client_ip) AS client_count,
       count(*) FILTER (cmcd_session_id != '') AS player_requests,
       avg((cmcd_buffer_starvation IS TRUE)::INT) FILTER (cmcd_session_id != '') AS stall_rate,
       avg(cmcd_measured_throughput) AS mean_throughput, avg(response_time_to_last_byte) AS mean_last_byte_ms
FROM ingest_cdn r JOIN enrich_cdn_by_ip_range USING (record_id)
GROUP BY ALL
