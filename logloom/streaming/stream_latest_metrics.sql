SELECT account_id, region, namespace, metric_name, labels, timestamp, unit, value
FROM ingest_encoder_metrics
QUALIFY row_number() OVER (
    PARTITION BY account_id, region, namespace, metric_name, labels
    ORDER BY timestamp DESC, delivery_id DESC, record_pos DESC, piece_pos DESC) = 1
