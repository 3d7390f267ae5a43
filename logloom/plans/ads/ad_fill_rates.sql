WITH breaks AS (
    SELECT batch_id, event_pos, originId, sessionType, timezone('UTC', timestamp)::DATE AS event_date,
           originAvailDuration AS offered, filledDuration AS filled, count(creative_pos) AS n
    FROM ad_first_posts WHERE availId IS NOT NULL GROUP BY ALL
)
SELECT originId, sessionType, event_date, count(*) AS breaks, count(*) FILTER (n = 0) AS empty_breaks,
       sum(n)::BIGINT AS creatives,
       coalesce(sum(offered) FILTER (filled IS NOT NULL), 0) AS offered_seconds,
       coalesce(sum(filled) FILTER (offered IS NOT NULL), 0) AS filled_seconds,
       filled_seconds / nullif(offered_seconds, 0) AS fill_rate
FROM breaks GROUP BY originId, sessionType, event_date
