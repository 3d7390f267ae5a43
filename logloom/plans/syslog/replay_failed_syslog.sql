SELECT record_id, 'Ok' AS result, priority // 8 AS facility, priority - 8 * facility AS severity,
       timestamp, hostname, program, processid, message
FROM syslog_lines WHERE is_line AND priority <= 191
UNION BY NAME
SELECT record_id, 'ProcessingFailed' AS result FROM syslog_lines WHERE NOT is_line OR priority > 191
