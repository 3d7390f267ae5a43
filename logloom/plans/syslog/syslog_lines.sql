-- Every record's text with its optional priority tag and, if the rest is a syslog line, its fields.
WITH decoded AS (
    SELECT *, array_to_string(
        [chr(('0x' || octet)::INT & 127) FOR octet IN regexp_extract_all(hex(try(from_base64(data))), '..')], '')
            AS text
    FROM syslog_records
), matched AS (
    SELECT *, regexp_extract(text,
        '^(?:<(\d{1,3})>)?((?:January|February|March|April|May|June|July|August|September|October|November|December'
        || '|Jan|Feb|Mar|Apr|Jun|Jul|Aug|Sep|Oct|Nov|Dec)\s+(?:0[1-9]|[12]\d|3[01]|[1-9])\s+'
        || '(?:2[0-3]|[01]?\d):[0-5]\d:(?:[0-5]?\d|60)(?:[:.,]\d+)?) (?:<\d+.\d+> )?'
        || '([a-zA-Z0-9._-]+) ([\w./%-]+)(?:\[([1-9]\d*)\])?: ([^\r\n]*)',
        ['priority', 'timestamp', 'hostname', 'program', 'processid', 'message']) AS line
    FROM decoded
)
SELECT record_id, batch_id, arrived_at, data, coalesce(line.timestamp != '', false) AS is_line,
       nullif(line.priority, '')::INT AS priority, line.timestamp, line.hostname, line.program,
       nullif(line.processid, '') AS processid, line.message
FROM matched
