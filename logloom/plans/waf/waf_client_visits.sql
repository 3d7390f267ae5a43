WITH paused AS (
    SELECT *, epoch_us(timestamp) - lag(epoch_us(timestamp)) OVER (PARTITION BY client_ip ORDER BY timestamp) AS pause
    FROM waf_log WHERE client_ip IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY client_ip ORDER BY timestamp) AS visit FROM paused
), marked AS (
    SELECT *, min(timestamp) FILTER (waf_action = 'BLOCK') OVER (PARTITION BY client_ip, visit) AS first_block_at
    FROM numbered
)
SELECT client_ip, min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*) AS requests,
       count(DISTINCT request_path) AS paths, count(*) FILTER (waf_action = 'BLOCK') AS blocked, first_block_at,
       count(*) FILTER (waf_action = 'ALLOW' AND timestamp > first_block_at) AS allowed_after_block
FROM marked GROUP BY client_ip, visit, first_block_at
