WITH typed AS (
    SELECT 'cdn' AS feed, t.timestamp, to_json(t) AS stored, to_json(f) AS sent
    FROM ingest_cdn t JOIN cdn_fields USING (record_id)
    UNION ALL
    SELECT 'waf', t.timestamp, to_json(t), event
    FROM ingest_waf t JOIN delivered_events USING (delivery_id, record_pos, piece_pos)
    UNION ALL
    SELECT 'encoder', t.timestamp, to_json(t), event
    FROM ingest_encoder_logs t JOIN delivered_events USING (delivery_id, record_pos, piece_pos)
    UNION ALL
    SELECT t.feed, t.timestamp, to_json(t), event
    FROM packager_requests t JOIN delivered_events USING (delivery_id, record_pos, piece_pos)
    UNION ALL
    SELECT t.feed, t.timestamp, to_json({value: map_from_entries(t.value)}), event
    FROM metric_points t JOIN delivered_events USING (delivery_id, record_pos, piece_pos)
    UNION ALL
    SELECT 'gateway', t.timestamp, to_json(t), try_cast(event AS JSON)
    FROM gateway_events t JOIN route_http_batches USING (batch_id, event_pos)
    UNION ALL
    SELECT 'ad', t.timestamp, to_json(t), json_object('avail', s.ad -> '$.avail', 'creative', s.creative)
    FROM ingest_ad_avails t JOIN ad_slots s
        ON t.batch_id = s.batch_id AND t.event_pos = s.event_pos AND t.creative_pos IS NOT DISTINCT FROM s.creative_pos
), checked(feeds, places) AS (VALUES
    (['cdn'], MAP {
        'response_time_to_first_byte': '/2', 'response_status_code': '/3', 'response_content_bytes': '/4',
        'request_total_bytes': '/9', 'response_time_to_last_byte': '/13', 'response_content_length': '/28',
        'request_port': '/31', 'request_headers_count': '/39', 'origin_first_byte_latency': '/42',
        'origin_last_byte_latency': '/43', 'cmcd_encoded_bitrate': '/45', 'cmcd_buffer_length': '/46',
        'cmcd_buffer_starvation': '/47', 'cmcd_object_duration': '/49', 'cmcd_deadline': '/50',
        'cmcd_measured_throughput': '/51', 'cmcd_playback_rate': '/55', 'cmcd_requested_maximum_throughput': '/56',
        'cmcd_startup': '/60', 'cmcd_top_bitrate': '/61', 'cmcd_version': '/62'}),
    (['waf'], MAP {
        'waf_nonterminatingmatchingrules': '/nonTerminatingMatchingRules', 'waf_ratebasedrulelist': '/rateBasedRuleList',
        'waf_rulegrouplist': '/ruleGroupList', 'waf_terminatingrulematchdetails': '/terminatingRuleMatchDetails',
        'waf_excludedrules': '/excludedRules', 'waf_requestheadersinserted': '/requestHeadersInserted'}),
    (['encoder'], MAP {'encoder_pipeline': '/encoder_pipeline'}),
    (['packager_egress', 'packager_ingress'], MAP {
        'account': '/account', 'processingTime': '/processingTime', 'sentBytes': '/sentBytes',
        'receivedBytes': '/receivedBytes'}),
    (['encoder_metrics', 'packager_metrics'], MAP {
        'value.max': '/value/max', 'value.min': '/value/min', 'value.sum': '/value/sum', 'value.count': '/value/count'}),
    (['gateway'], MAP {'durationMs': '/durationMs', 'statusCode': '/statusCode'}),
    (['ad'], MAP {
        'originAvailDuration': '/avail/originAvailDuration', 'numAds': '/avail/numAds',
        'filledDuration': '/avail/filledDuration', 'fillRate': '/avail/fillRate',
        'driftMillisecondsAtAvailStart': '/avail/driftMillisecondsAtAvailStart',
        'slate_duration': '/avail/slateAd/transcodedAdDuration', 'vastDuration': '/creative/vastDuration',
        'transcodedAdDuration': '/creative/transcodedAdDuration'})
), outcomes AS (
    SELECT feed, place.key AS column_name, timestamp,
           CASE WHEN (stored ->> ('$.' || place.key)) IS NOT NULL THEN 'filled'
                WHEN (sent ->> place.value) IS NULL OR feed = 'gateway' AND (sent ->> place.value) IN ('-', 'null')
                    THEN 'missing'
                ELSE 'misfit' END AS outcome
    FROM typed JOIN checked ON list_contains(feeds, feed), unnest(map_entries(places)) AS listed(place)
)
SELECT feed, column_name, count(*) FILTER (outcome = 'filled') AS filled,
       count(*) FILTER (outcome = 'missing') AS missing, count(*) FILTER (outcome = 'misfit') AS misfit,
       min(timestamp) FILTER (outcome = 'misfit') AS first_misfit,
       max(timestamp) FILTER (outcome = 'misfit') AS last_misfit
FROM outcomes GROUP BY feed, column_name
