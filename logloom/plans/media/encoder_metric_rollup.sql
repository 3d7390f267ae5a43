WITH points AS (
    SELECT *, map_from_entries(value) AS stats
    FROM (SELECT DISTINCT account_id, region, namespace, metric_name, labels, timestamp, value
        FROM ingest_encoder_metrics)
)
SELECT account_id, region, namespace, metric_name, labels, time_bucket(INTERVAL 5 MINUTE, timestamp) AS bucket,
       count(*) AS points, min(stats['min']) AS value_min, max(stats['max']) AS value_max,
       sum(stats['sum']) AS value_sum, sum(stats['count']) AS value_count,
       sum(stats['sum']) FILTER (stats['count'] IS NOT NULL)
           / nullif(sum(stats['count']) FILTER (stats['sum'] IS NOT NULL), 0) AS value_mean
FROM points GROUP BY ALL
