SELECT batch_id, event_pos, timestamp, requestId, postalCode, l.entry_id IS NOT NULL AS matched,
       l.city AS geo_city, l.region AS geo_region, l.region_code AS geo_region_code, l.country AS geo_country,
       l.continent AS geo_continent, l.latitude AS geo_latitude, l.longitude AS geo_longitude,
       l.timezone AS geo_timezone, l.colo AS geo_colo, l.client_ip AS geo_client_ip, l.metro_code AS geo_metro_code
FROM gateway_events LEFT JOIN upsert_location_dictionary l ON l.postal_code = postalCode
