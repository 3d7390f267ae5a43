SELECT waf_action, count(*) AS requests, 100 * count(*) / sum(count(*)) OVER () AS percent
FROM waf_last_two_days GROUP BY waf_action
