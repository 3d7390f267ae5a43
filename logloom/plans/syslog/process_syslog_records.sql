SELECT record_id, batch_id, 'Ok' AS result,
       to_base64(encode(concat(
           '{"timestamp":', to_json(timestamp), ',"hostname":', to_json(hostname), ',"program":', to_json(program),
           ',"processid":"' || processid || '"', ',"message":', to_json(message), '}'))) AS data,
       timestamp, hostname, program, processid, message
FROM syslog_lines WHERE is_line AND priority IS NULL
UNION ALL BY NAME
SELECT record_id, batch_id, 'ProcessingFailed' AS result, data
FROM syslog_lines WHERE NOT is_line OR priority IS NOT NULL
