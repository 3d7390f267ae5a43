SELECT batch_id, event_pos, creative_pos, tracked.key AS event_name, (place - 1)::INT AS url_pos, url, timestamp,
       ad ->> '$.sessionId' AS sessionId, creative ->> '$.creativeUniqueId' AS creativeUniqueId
FROM ad_slots, json_each(creative, '$.trackingEvents') AS tracked,
     unnest(tracked.value ->> '$[*]') WITH ORDINALITY AS listed(url, place)
WHERE url IS NOT NULL
