SELECT delivery_id, record_pos, piece_pos, iso_time AS timestamp,
       try_cast(regexp_extract(top['encoder_pipeline'], '^-?\d+$') AS TINYINT) AS encoder_pipeline,
       top['logger_name'] AS logger_name,
       top['message'] AS message,
       coalesce(MAP {'D': 'debug', 'I': 'info', 'W': 'warning', 'E': 'error'}[top['severity']], 'unknown') AS level,
       top['channel_arn'] AS channel_arn,
       coalesce(split(channel_arn, ':')[4], '') AS region,
       coalesce(split(channel_arn, ':')[5], '') AS account_id,
       coalesce(split(channel_arn, ':')[7], '') AS channel_id
FROM delivered_events
WHERE feed = 'encoder' AND iso_time IS NOT NULL AND own_time NOT LIKE '%Z'
