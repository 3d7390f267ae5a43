SELECT batch_id, count(*) FILTER (result = 'Ok') AS succeeded, count(*) FILTER (result != 'Ok') AS failed
FROM process_syslog_records GROUP BY batch_id
