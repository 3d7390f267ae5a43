WITH objects AS (
    SELECT e.feed, received_at, event FROM delivered_events e JOIN deliveries USING (delivery_id)
    UNION ALL
    SELECT feed, received_at, try_cast(event AS JSON)
    FROM route_http_batches JOIN http_batches USING (batch_id) WHERE status = 'ok'
), declarations(feeds, names) AS (
    VALUES
    (['waf'], 'timestamp formatVersion httpRequest action httpSourceId responseCodeSent ja3Fingerprint requestId
        nonTerminatingMatchingRules rateBasedRuleList ruleGroupList terminatingRuleId terminatingRuleMatchDetails
        excludedRules requestHeadersInserted terminatingRuleType webaclId captchaResponse challengeResponse'),
    (['encoder'], 'timestamp data.timestamp encoder_pipeline logger_name message severity channel_arn'),
    (['encoder_metrics', 'packager_metrics'], 'timestamp data.timestamp requestId data.requestId dimensions value
        account_id metric_name metric_stream_name namespace region unit'),
    (['packager_egress', 'packager_ingress'], 'timestamp data.timestamp requestId data.requestId account channelArn
        channelId clientIp domainName method processingTime protocol sentBytes receivedBytes statusCode userAgent
        request'),
    (['packager_egress'], 'endpointArn endpointId'),
    (['gateway'], 'timestamp durationMs statusCode accountName asOrganization asn city clientIP colo continent country
        deploymentName gatewayUserAgent instanceId latitude logSourceVersion longitude method metroCode operationId
        postalCode projectName region regionCode requestId routePath systemRouteName timezone url userSub
        hashmap_message'),
    (['ad'], 'eventTimestamp awsAccountId originId customerId eventType sessionType requestId eventDescription
        sessionId source_sessionId avail')
), declared AS (
    SELECT feed, unnest(regexp_split_to_array(names, '\s+')) AS json_key
    FROM declarations, unnest(feeds) AS listed(feed)
)
SELECT feed, json_key, count(*) AS events, min(received_at) AS first_seen, max(received_at) AS last_seen
FROM (SELECT *, unnest(list_distinct(json_keys(event))) AS json_key FROM objects)
ANTI JOIN declared USING (feed, json_key)
WHERE feed IN (SELECT feed FROM declared)
GROUP BY ALL
