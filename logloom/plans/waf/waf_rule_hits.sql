WITH roles AS (
    SELECT *, unnest(['terminating', 'non_terminating', 'rate_based', 'group', 'excluded']) AS role,
           unnest([[waf_terminatingruleid], waf_nonterminatingmatchingrules, waf_ratebasedrulelist,
                   waf_rulegrouplist, waf_excludedrules]) AS rules
    FROM waf_log
)
SELECT waf_webaclid, role, rule, count(*) AS requests, count(*) FILTER (waf_action = 'BLOCK') AS blocked,
       count(DISTINCT client_ip) AS client_count
FROM (SELECT *, unnest(list_distinct(rules)) AS rule FROM roles)
GROUP BY ALL
