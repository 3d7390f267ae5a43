SELECT account_id, region, namespace, metric_name, labels,
       lag(timestamp) OVER (PARTITION BY account_id, region, namespace, metric_name, labels ORDER BY timestamp)
           AS gap_start,
       timestamp AS gap_end, ceil((epoch_ms(gap_end) - epoch_ms(gap_start)) / 60000)::BIGINT - 1 AS missing_points
FROM ingest_encoder_metrics
QUALIFY missing_points > 0
