WITH lines AS (
    SELECT *,
           [try_cast(if(translate(cell, '0123456789', '') = '', cell, NULL) AS BIGINT) FOR cell IN f] AS n,
           [try_cast(floor(try_cast(f[place] AS DECIMAL(30, 12)) * 1000) AS UINTEGER)::BIGINT
            FOR place IN [3, 14, 43, 44]] AS ms,
           split(coalesce(f[38], ''), '%0A')[:-2] AS headers,
           try(make_timestamptz(floor(regexp_extract(f[1], '^\d{1,11}(\.\d+)?$')::DECIMAL(30,
               12) * 1000)::BIGINT * 1000))
               AS timestamp
    FROM cdn_fields WHERE len(f) = 63
)
SELECT record_id, arrived_at,
       'cloudfront' AS ingest_cdn, 'real time logs' AS ingest_source, 'edge' AS ingest_layer, 'cdn' AS ingest_transform,
       timestamp, f[2] AS client_ip, ms[1] AS response_time_to_first_byte,
       try_cast(n[4] AS UINTEGER)::BIGINT AS response_status_code, n[5] AS response_content_bytes,
       f[6] AS request_method, f[7] AS request_protocol_version, f[8] AS request_host, n[10] AS request_total_bytes,
       f[11] AS pop, f[12] AS edge_request_id, f[13] AS cf_distribution_domain_name,
       ms[2] AS response_time_to_last_byte, f[15] AS http_request_protocol_version,
       -- DuckDB refuses a lone Latin-1 byte, which some agents send, so it is replaced beforehand.
       url_decode(regexp_replace(coalesce(f[17], ''), '%[C-F][0-9A-F]([^%]|$)', '%EF%BF%BD\1', 'g'))
           AS request_user_agent,
       url_decode(coalesce(f[18], '')) AS request_referer,
       f[19] AS request_cookie, url_decode(url_decode(coalesce(f[20], ''))) AS request_query_string,
       f[21] AS cache_edge_response_result_type, f[22] AS request_x_forwarded_for, f[23] AS request_ssl_protocol,
       f[24] AS request_ssl_cipher, f[25] AS cache_edge_result_type, f[26] AS cf_fle_encrypted_fields,
       f[27] AS cf_fle_status, url_decode(coalesce(f[28], '')) AS response_content_type,
       n[29] AS response_content_length, f[30] AS cf_range_start, f[31] AS cf_range_end,
       try_cast(n[32] AS UINTEGER)::BIGINT AS request_port, f[33] AS cache_edge_detailed_result_type,
       f[34] AS client_country_iso_code, f[35] AS request_accept_encoding, f[36] AS request_accept,
       f[37] AS cache_behavior_path_pattern, n[40] AS request_headers_count, f[41] AS cf_primary_distribution_id,
       f[42] AS cf_primary_distribution_dns_name, ms[3] AS origin_first_byte_latency, ms[4] AS origin_last_byte_latency,
       f[45] AS client_asn, n[46] AS cmcd_encoded_bitrate, n[47] AS cmcd_buffer_length,
       try_cast(f[48] AS BOOLEAN) AS cmcd_buffer_starvation, f[49] AS cmcd_content_id, n[50] AS cmcd_object_duration,
       n[51] AS cmcd_deadline, n[52] AS cmcd_measured_throughput,
       url_decode(url_decode(coalesce(f[53], ''))) AS cmcd_next_object_request, f[54] AS cmcd_next_range_request,
       f[55] AS cmcd_object_type, try_cast(n[56] AS UTINYINT)::SMALLINT AS cmcd_playback_rate,
       n[57] AS cmcd_requested_maximum_throughput, f[58] AS cmcd_streaming_format,
       url_decode(coalesce(f[59], '')) AS cmcd_session_id, f[60] AS cmcd_stream_type,
       try_cast(n[61] AS UTINYINT)::SMALLINT AS cmcd_startup, n[62] AS cmcd_top_bitrate,
       try_cast(n[63] AS UINTEGER)::BIGINT AS cmcd_version,
       f[16] IS NOT DISTINCT FROM 'IPv6' AS client_is_ipv6,
       f[30] || '-' || f[31] AS response_range,
       try_cast(epoch_us(arrived_at) // 1000000 - epoch_us(timestamp) // 1000000 AS UINTEGER)::BIGINT AS ingest_latency,
       regexp_replace(url_decode(url_decode(coalesce(f[9], ''))), '^[a-z]+://[^/?#]*|(?s:[?#].*)', '', 'g')
           AS request_path,
       [split(header, ':')[1] FOR header IN headers] AS request_header_names,
       [url_decode(coalesce(array_to_string(split(header[2:], ':')[2:], ':'), '')) FOR header IN headers]
           AS request_header_values
FROM lines
WHERE timestamp IS NOT NULL
