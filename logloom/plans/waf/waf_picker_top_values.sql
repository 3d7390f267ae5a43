SELECT field, (row_number() OVER (PARTITION BY field ORDER BY count(*) DESC, value))::INT AS rank, value,
       count(*) AS requests
FROM waf_last_two_days UNPIVOT (value FOR field IN (request_method, waf_action, client_country_iso_code))
GROUP BY field, value
QUALIFY rank <= 10
