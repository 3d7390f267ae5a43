-- The points of both metric feeds, without the packager's undeclared fields.
SELECT feed, delivery_id, record_pos, piece_pos, epoch_time AS timestamp,
       if(json_type(event, '$.dimensions') = 'OBJECT', [
           {key: name, value: json_extract(event, '$.dimensions') ->> name}
           FOR name IN list_sort(json_keys(event, '$.dimensions'))], NULL) AS labels,
       if(json_type(event, '$.value') = 'OBJECT', [
           {key: name, value: try_cast(json_extract(event, '$.value') ->> name AS DOUBLE)}
           FOR name IN list_sort(json_keys(event, '$.value'))], NULL) AS value,
       top['account_id'] AS account_id,
       top['metric_name'] AS metric_name,
       top['metric_stream_name'] AS metric_stream_name,
       top['namespace'] AS namespace,
       top['region'] AS region,
       coalesce(envelope_id, top['data.requestId'], top['requestId']) AS requestId,
       top['unit'] AS unit
FROM delivered_events
WHERE feed IN ('encoder_metrics', 'packager_metrics') AND epoch_time IS NOT NULL
