-- The rows of each ad event's first post.
SELECT * FROM ingest_ad_avails
QUALIFY requestId IS NULL OR rank() OVER (PARTITION BY requestId ORDER BY batch_id, event_pos) = 1
