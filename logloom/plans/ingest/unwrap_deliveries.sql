WITH envelopes AS (
    SELECT *, coalesce(json_type(envelope, '$.records') = 'ARRAY', false) AS intact
    FROM (SELECT *, try_cast(body AS JSON) AS envelope FROM deliveries)
), records AS (
    SELECT delivery_id, feed, (place - 1)::INT AS record_pos, record ->> '$.data' AS data,
           if(json_type(envelope, '$.requestId') IN ('OBJECT', 'ARRAY'), NULL, envelope ->> '$.requestId')
               AS envelope_id,
           try(make_timestamptz(regexp_extract(envelope ->> '$.timestamp', '^-?\d+$')::BIGINT * 1000)) AS envelope_time,
           try(decode(from_base64(record ->> '$.data'))) AS payload
    FROM envelopes, unnest(envelope -> '$.records[*]') WITH ORDINALITY AS listed(record, place)
    WHERE intact
), payloads AS (
    SELECT *, [
        trim(part, E' \t\r\n')
        FOR part IN if(json_type(try_cast(payload AS JSON)) = 'OBJECT', [payload], split(payload, E'\n'))
        IF trim(part, E' \t\r\n') != ''
    ] AS pieces
    FROM records
)
SELECT delivery_id, record_pos, (place - 1)::INT AS piece_pos, feed, envelope_id, envelope_time,
       if(json_type(try_cast(piece AS JSON)) = 'OBJECT', 'ok', 'bad_json') AS status, piece
FROM payloads, unnest(pieces) WITH ORDINALITY AS listed(piece, place)
UNION ALL
SELECT delivery_id, record_pos, NULL, feed, envelope_id, envelope_time, 'bad_record', data
FROM records WHERE payload IS NULL
UNION ALL
SELECT delivery_id, NULL, NULL, feed, NULL, NULL, 'bad_envelope', body
FROM envelopes WHERE NOT intact
