WITH located AS (
    SELECT g.*, unnest([if(l.continent = 'EU', 'continent', NULL), if(l.country = 'US', 'country', NULL)]) AS selection
    FROM gateway_events g JOIN upsert_location_dictionary l ON l.postal_code = g.postalCode
)
SELECT selection, batch_id, event_pos, timestamp, requestId, postalCode, routePath, statusCode
FROM located WHERE selection IS NOT NULL
