WITH stored_pieces AS (
    SELECT delivery_id, record_pos, piece_pos FROM ingest_waf
    UNION ALL SELECT delivery_id, record_pos, piece_pos FROM ingest_encoder_logs
    UNION ALL SELECT delivery_id, record_pos, piece_pos FROM metric_points
    UNION ALL SELECT delivery_id, record_pos, piece_pos FROM packager_requests
), stored_events AS (
    SELECT batch_id, event_pos FROM gateway_events UNION ALL SELECT batch_id, event_pos FROM ad_slots
), strays AS (
    SELECT * FROM deliveries
    WHERE coalesce(feed, '') NOT IN
        ('waf', 'encoder', 'encoder_metrics', 'packager_egress', 'packager_ingress', 'packager_metrics')
)
SELECT 'cdn_records' AS source, record_id::VARCHAR AS source_id, NULL::INT AS record_pos, NULL::INT AS piece_pos,
       if(len(f) = 63, 'bad_time', 'bad_fields') AS reason, line AS raw
FROM cdn_fields ANTI JOIN ingest_cdn USING (record_id)
UNION ALL
SELECT 'deliveries', delivery_id::VARCHAR, NULL, NULL, 'unrouted', body FROM strays
UNION ALL
SELECT 'deliveries', delivery_id::VARCHAR, record_pos, piece_pos, if(status = 'ok', 'bad_time', status), piece
FROM unwrap_deliveries ANTI JOIN strays USING (delivery_id)
ANTI JOIN stored_pieces USING (delivery_id, record_pos, piece_pos)
UNION ALL
SELECT 'http_batches', batch_id::VARCHAR, event_pos, NULL, if(status = 'ok', 'bad_time', status), body
FROM route_http_batches JOIN http_batches USING (batch_id) ANTI JOIN stored_events USING (batch_id, event_pos)
UNION ALL
SELECT 'syslog_records', record_id, NULL, NULL, result, data FROM process_syslog_records WHERE result != 'Ok'
