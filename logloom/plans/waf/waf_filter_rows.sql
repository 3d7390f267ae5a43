SELECT view_id, request_id, timestamp, client_ip, request_method, request_path, waf_action, host_header AS host
FROM waf_rows_of_views
