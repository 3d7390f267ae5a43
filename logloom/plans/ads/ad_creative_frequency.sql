WITH plays AS (
    SELECT this.*, earlier.batch_id IS NOT NULL AS repeated,
           count(this.sessionId) OVER (PARTITION BY this.creativeUniqueId, this.sessionId) AS in_session
    FROM ad_first_posts this
    LEFT JOIN ad_first_posts earlier ON earlier.batch_id = this.batch_id AND earlier.event_pos = this.event_pos
        AND earlier.creative_pos = this.creative_pos - 1 AND earlier.creativeUniqueId = this.creativeUniqueId
    WHERE this.creativeUniqueId != ''
)
SELECT creativeUniqueId, count(*) AS plays, coalesce(sum(transcodedAdDuration), 0) AS played_seconds,
       count(DISTINCT sessionId) AS sessions, max(in_session) AS max_per_session,
       count(*) FILTER (repeated) AS back_to_back
FROM plays GROUP BY creativeUniqueId
