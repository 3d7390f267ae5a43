WITH responses AS (
    SELECT *, unnest(['captcha', 'challenge']) AS kind, unnest([waf_captcharesponse, waf_challengeresponse]) AS response
    FROM waf_log
), tests AS (
    SELECT *, timezone('UTC', timestamp)::DATE AS event_date,
           [e.value FOR e IN response IF e.key = 'status'][1] AS status
    FROM responses WHERE len(response) > 0
)
SELECT event_date, kind, status, count(*) AS tests,
       count(*) / sum(count(*)) OVER (PARTITION BY event_date, kind) AS share, count(DISTINCT client_ip) AS client_count
FROM tests GROUP BY event_date, kind, status
