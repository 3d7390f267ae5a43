-- The encoder metric points that have a sum and a positive count.
SELECT *, map_from_entries(labels) AS label, map_from_entries(value)['sum'] AS total,
       map_from_entries(value)['count'] AS samples, total / samples AS reading
FROM ingest_encoder_metrics WHERE total IS NOT NULL AND samples > 0
