WITH messages AS (
    SELECT DISTINCT *, regexp_extract(timestamp, '^(...)\w*\s+(\d+)\s+(\d+)', ['month', 'day', 'hour']) AS written,
           timezone('UTC', arrived_at) AS arrival
    FROM syslog_lines WHERE is_line AND priority IS NULL
)
SELECT timezone('UTC', try_strptime(concat_ws(' ', year(arrival) - (written.month = 'Dec' AND month(arrival) = 1)::INT,
                                              written.month, written.day, written.hour), '%Y %b %d %H')) AS bucket,
       hostname, program, count(*) AS messages, count(DISTINCT processid) AS processes
FROM messages GROUP BY ALL
