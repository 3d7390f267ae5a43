WITH sessions AS (
    SELECT request_host, cmcd_session_id, min(timestamp) AS started_at, max(timestamp) AS ended_at
    FROM ingest_cdn WHERE request_host IS NOT NULL AND cmcd_session_id != '' GROUP BY ALL
), at_starts AS (
    SELECT s.request_host, s.cmcd_session_id, s.started_at, count(*) AS viewers
    FROM sessions s JOIN sessions o ON o.request_host = s.request_host AND s.started_at BETWEEN o.started_at
        AND o.ended_at
    GROUP BY ALL
)
SELECT request_host, count(*) AS sessions, max(viewers) AS peak_viewers,
       first(started_at ORDER BY viewers DESC, started_at) AS peak_at
FROM at_starts GROUP BY request_host
