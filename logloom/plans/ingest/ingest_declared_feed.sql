WITH found AS (
    SELECT *, [nullif(nullif(text, 'default'), '') FOR text IN json_extract_string(event, [
        '/timestamp', '/requestId', '/httpRequest/requestId', '/httpRequest/country', '/httpRequest/args',
        '/labels/0/name', '/responseCodeSent', '/terminatingRuleId', '/action'])] AS texts
    FROM delivered_events WHERE feed = 'waf'
)
SELECT delivery_id, record_pos, piece_pos,
       try(make_timestamptz(regexp_extract(texts[1], '^-?\d{1,14}$')::BIGINT * 1000)) AS timestamp,
       coalesce(texts[2], texts[3]) AS request_ref,
       coalesce(texts[4], 'ZZ') AS country,
       texts[5] AS args,
       texts[6] AS first_label,
       coalesce(try_cast(regexp_extract(texts[7], '^\d+$') AS UINTEGER), 200)::BIGINT AS status,
       texts[8] AS terminatingRuleId,
       texts[9] IS NOT DISTINCT FROM 'BLOCK' AS blocked,
       if(blocked, terminatingRuleId, NULL) AS blocking_rule
FROM found
WHERE timestamp IS NOT NULL
