WITH RECURSIVE blocks AS (
    SELECT client_ip, nullif(waf_ja3_fingerprint, '') AS fingerprint
    FROM waf_log WHERE waf_action = 'BLOCK' AND client_ip IS NOT NULL
), uses AS (
    SELECT DISTINCT * FROM blocks
), links AS (
    SELECT DISTINCT a.client_ip AS one, b.client_ip AS other FROM uses a JOIN uses b USING (fingerprint)
), reach AS (
    SELECT client_ip, client_ip AS reached FROM uses
    UNION SELECT client_ip, other FROM reach JOIN links ON one = reached
), members AS (
    SELECT * FROM (SELECT client_ip, min(reached) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY ALL)
    JOIN (SELECT client_ip, count(*) AS blocked FROM blocks GROUP BY ALL) USING (client_ip)
)
SELECT *, (sum(blocked) OVER (PARTITION BY cluster_id))::BIGINT AS cluster_blocked FROM members
