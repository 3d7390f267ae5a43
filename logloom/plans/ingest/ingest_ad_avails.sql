SELECT batch_id, event_pos, creative_pos, timestamp,
       ad ->> '$.awsAccountId' AS awsAccountId,
       ad ->> '$.originId' AS originId,
       ad ->> '$.customerId' AS customerId,
       ad ->> '$.eventType' AS eventType,
       ad ->> '$.sessionType' AS sessionType,
       ad ->> '$.requestId' AS requestId,
       ad ->> '$.eventDescription' AS eventDescription,
       ad ->> '$.sessionId' AS sessionId,
       ad ->> '$.source_sessionId' AS source_sessionId,
       ad ->> '$.avail.availId' AS availId,
       try_cast(ad ->> '$.avail.originAvailDuration' AS DOUBLE) AS originAvailDuration,
       try_cast(regexp_extract(ad ->> '$.avail.numAds', '^-?\d+$') AS INT) AS numAds,
       try_cast(ad ->> '$.avail.filledDuration' AS DOUBLE) AS filledDuration,
       try_cast(ad ->> '$.avail.fillRate' AS DOUBLE) AS fillRate,
       try_cast(regexp_extract(ad ->> '$.avail.driftMillisecondsAtAvailStart', '^-?\d+$') AS BIGINT)
           AS driftMillisecondsAtAvailStart,
       ad ->> '$.avail.slateAd.uri' AS slate_uri,
       try_cast(ad ->> '$.avail.slateAd.transcodedAdDuration' AS DOUBLE) AS slate_duration,
       creative ->> '$.uri' AS uri,
       creative ->> '$.creativeUniqueId' AS creativeUniqueId,
       creative ->> '$.adSystem' AS adSystem,
       try_cast(creative ->> '$.vastDuration' AS DOUBLE) AS vastDuration,
       try_cast(creative ->> '$.transcodedAdDuration' AS DOUBLE) AS transcodedAdDuration
FROM ad_slots
