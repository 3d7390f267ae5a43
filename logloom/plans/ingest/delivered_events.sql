-- The delivered JSON objects, with their top-level scalars as text and their own time read in each format.
WITH objects AS (
    SELECT *, try_cast(piece AS JSON) AS event FROM unwrap_deliveries WHERE status = 'ok'
), opened AS (
    SELECT *, map_from_entries([
        (name, event ->> name) FOR name IN list_distinct(json_keys(event))
        IF json_type(json_extract(event, name)) NOT IN ('OBJECT', 'ARRAY')
    ]) AS top, coalesce(top['data.timestamp'], top['timestamp']) AS own_time
    FROM objects
)
SELECT *,
       try(make_timestamptz(regexp_extract(own_time, '^-?\d{1,14}$')::BIGINT * 1000)) AS epoch_time,
       date_trunc('millisecond', try_cast(
           regexp_extract(own_time, '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d{1,6})?)Z?$', 1) || 'Z'
           AS TIMESTAMPTZ)) AS iso_time
FROM opened
