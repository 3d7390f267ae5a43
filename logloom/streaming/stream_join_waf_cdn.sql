SELECT request_id, w.timestamp AS waf_time, c.timestamp AS cdn_time, waf_action, record_id, response_status_code, pop
FROM waf_log w JOIN ingest_cdn c ON request_id = edge_request_id
WHERE abs(epoch_us(w.timestamp) - epoch_us(c.timestamp)) <= 60000000
