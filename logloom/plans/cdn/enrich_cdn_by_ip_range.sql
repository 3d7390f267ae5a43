WITH addressed AS (
    SELECT *, [try_cast(octet AS BIGINT) FOR octet IN split(client_ip, '.')] AS o,
           if(regexp_full_match(client_ip, '\d{1,3}(\.\d{1,3}){3}') AND list_max(o) <= 255,
              ((o[1] * 256 + o[2]) * 256 + o[3]) * 256 + o[4], NULL) AS address
    FROM ingest_cdn
)
SELECT record_id, timestamp, client_ip, asn, as_organization, country, city, postal_code, latitude, longitude
FROM addressed
LEFT JOIN asn_ranges a ON address BETWEEN a.ip_from AND a.ip_to
LEFT JOIN city_ranges c ON address BETWEEN c.ip_from AND c.ip_to
