-- Every saved view with each whole firewall row that it selects.
WITH tested AS (
    SELECT v.view_id, v.interval_seconds, w.*, [h.value FOR h IN w.http_headers IF h.key = 'host'][1] AS host_header, [
        {value: host_header, chosen: v.host},
        {value: w.request_method, chosen: v.request_method},
        {value: w.waf_action, chosen: v.waf_action},
        {value: w.request_path, chosen: v.request_path},
        {value: w.client_country_iso_code, chosen: v.client_country_iso_code},
        {value: w.client_ip, chosen: v.client_ip},
        {value: w.waf_requestid, chosen: v.waf_requestid},
        {value: [h.value FOR h IN w.http_headers IF h.key = 'x-amz-cf-id'][1], chosen: v.x_amz_cf_id},
        {value: [h.value FOR h IN w.http_headers IF h.key = 'user-agent'][1], chosen: v.user_agent}
    ] AS tests
    FROM dashboard_views v JOIN waf_log w ON w.timestamp BETWEEN v.range_start AND v.range_end
)
SELECT * FROM tested
WHERE [t FOR t IN tests IF len([c FOR c IN t.chosen IF c != '']) > 0 AND NOT list_contains(t.chosen, 'All')
                           AND NOT coalesce(t.value != '' AND list_contains(t.chosen, t.value), false)] = []
