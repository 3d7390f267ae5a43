-- Typed firewall events from both deliveries and files, including those without a valid time.
WITH contents AS (
    SELECT file_path, [
        part FOR part IN if(json_type(try_cast(content AS JSON)) = 'OBJECT', [content], split(content, E'\n'))
        IF trim(part, E' \t\r\n') != ''
    ] AS pieces
    FROM waf_files
), events AS (
    SELECT delivery_id, record_pos, piece_pos, envelope_id, envelope_time, event
    FROM delivered_events WHERE feed = 'waf'
    UNION ALL BY NAME
    SELECT file_path, (place - 1)::INT AS piece_pos, try_cast(piece AS JSON) AS event
    FROM contents, unnest(pieces) WITH ORDINALITY AS listed(piece, place)
), opened AS (
    SELECT *,
           [json_extract_string(header, '$.*') FOR header IN if(
               json_type(event, '$.httpRequest.headers') = 'ARRAY',
               json_extract(event, '$.httpRequest.headers[*]'), ['{"none":"true"}'::JSON])] AS headers,
           map_from_entries([
               (name, json_extract_string(json_extract(event, name), '$[*]'))
                   FOR name IN list_distinct(json_keys(event))
               IF json_type(json_extract(event, name)) = 'ARRAY']) AS lists,
           map_from_entries([
               (name, [{key: member, value: json_extract(event, name) ->> member}
                       FOR member IN list_sort(json_keys(json_extract(event, name)))])
               FOR name IN list_distinct(json_keys(event)) IF json_type(json_extract(event, name)) = 'OBJECT']) AS maps,
           try(make_timestamptz(regexp_extract(event ->> '$.timestamp', '^-?\d{1,14}$')::BIGINT * 1000)) AS timestamp
    FROM events
)
SELECT delivery_id, record_pos, file_path, piece_pos, envelope_time,
       'firehose' AS ingest_source, 'waf' AS ingest_cdn, 'edge' AS ingest_layer, 'waf' AS ingest_transform,
       event ->> '$.formatVersion' AS version,
       timestamp,
       event ->> '$.httpRequest.country' AS client_country_iso_code,
       event ->> '$.httpRequest.clientIp' AS client_ip,
       url_decode(event ->> '$.httpRequest.args') AS request_query_string,
       event ->> '$.httpRequest.httpMethod' AS request_method,
       event ->> '$.httpRequest.httpVersion' AS http_request_protocol_version,
       event ->> '$.httpRequest.requestId' AS request_id,
       event ->> '$.httpRequest.uri' AS request_path,
       event ->> '$.action' AS waf_action,
       event ->> '$.httpSourceId' AS waf_source_id,
       event ->> '$.responseCodeSent' AS waf_responsecodesent,
       event ->> '$.ja3Fingerprint' AS waf_ja3_fingerprint,
       lists['nonTerminatingMatchingRules'] AS waf_nonterminatingmatchingrules,
       lists['rateBasedRuleList'] AS waf_ratebasedrulelist,
       lists['ruleGroupList'] AS waf_rulegrouplist,
       coalesce(envelope_id, event ->> '$.requestId') AS waf_requestid,
       event ->> '$.terminatingRuleId' AS waf_terminatingruleid,
       lists['terminatingRuleMatchDetails'] AS waf_terminatingrulematchdetails,
       lists['excludedRules'] AS waf_excludedrules,
       lists['requestHeadersInserted'] AS waf_requestheadersinserted,
       event ->> '$.terminatingRuleType' AS waf_terminatingruletype,
       event ->> '$.webaclId' AS waf_webaclid,
       [{key: name, value: [header[2] FOR header IN headers IF header[1] = name][1]}
        FOR name IN list_sort(list_distinct([header[1] FOR header IN headers]))] AS http_headers,
       maps['captchaResponse'] AS waf_captcharesponse,
       maps['challengeResponse'] AS waf_challengeresponse
FROM opened
