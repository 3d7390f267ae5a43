SELECT if(file_path IS NULL, 'delivery', 'file') AS origin, request_id, timestamp, waf_action, client_ip, request_path,
       waf_requestid
FROM waf_events
WHERE timestamp IS NOT NULL
QUALIFY file_path IS NULL
    OR request_id IS NOT NULL AND row_number() OVER (PARTITION BY request_id ORDER BY file_path NULLS FIRST,
        piece_pos) = 1
