WITH selected AS (
    SELECT *, to_timestamp(floor(epoch(timestamp) / interval_seconds) * interval_seconds) AS bucket
    FROM waf_rows_of_views
)
SELECT view_id, 'actions_over_time' AS panel, bucket, waf_action AS label, count(*) AS requests
FROM selected GROUP BY ALL
UNION ALL SELECT view_id, 'requests_over_time', bucket, NULL, count(*) FROM selected GROUP BY ALL
UNION ALL SELECT view_id, 'by_country', NULL, client_country_iso_code, count(*) FROM selected GROUP BY ALL
UNION ALL SELECT view_id, 'by_action', NULL, waf_action, count(*) FROM selected GROUP BY ALL
