WITH logs AS (
    SELECT 'waf' AS feed, timestamp, request_id, waf_action, http_headers AS pairs FROM waf_log
    UNION ALL BY NAME
    SELECT 'gateway' AS feed, timestamp, requestId, routePath, auto_key_value_map AS pairs FROM gateway_events
), looked_up AS (
    SELECT *, [[pair.value FOR pair IN pairs IF pair.key = name][1] FOR name IN [
        'request_id', 'waf_action', 'requestId', 'routePath', 'host', 'user-agent', 'x-app.build', 'took']] AS found
    FROM logs
)
SELECT feed, timestamp,
       if(feed = 'waf', request_id, found[1]) AS request_id, if(feed = 'waf', waf_action, found[2]) AS waf_action,
       if(feed = 'waf', found[3], requestId) AS requestId, if(feed = 'waf', found[4], routePath) AS routePath,
       found[5] AS host, found[6] AS user_agent, found[7] AS x_app_build, found[8] AS took
FROM looked_up
