WITH centered AS (
    SELECT *, quantile_disc(reading, 0.5) OVER (PARTITION BY account_id, region, namespace, metric_name, labels)
               AS center
    FROM encoder_readings
)
SELECT delivery_id, record_pos, piece_pos, metric_name, labels, timestamp, reading, center,
       quantile_disc(abs(reading - center), 0.5) OVER (PARTITION BY account_id, region, namespace, metric_name, labels)
           AS spread
FROM centered
QUALIFY abs(reading - center) > greatest(5.189 * spread, 0.001)
