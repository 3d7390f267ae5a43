WITH newest AS (
    SELECT *, map_from_entries([
        (name, [e.value FOR e IN http_headers IF e.key = name][1])
            FOR name IN list_distinct([e.key FOR e IN http_headers])
    ]) AS h
    FROM waf_last_two_days ORDER BY timestamp DESC, request_id NULLS LAST LIMIT 100
)
SELECT * EXCLUDE (http_headers, h),
       h['accept'] AS header_accept,
       h['accept-encoding'] AS header_accept_encoding,
       h['accept-language'] AS header_accept_language,
       h['host'] AS header_host,
       h['priority'] AS header_priority,
       h['range'] AS header_range,
       h['referer'] AS header_referer,
       h['sec-ch-ua'] AS header_sec_ch_ua,
       h['sec-ch-ua-mobile'] AS header_sec_ch_ua_mobile,
       h['sec-ch-ua-platform'] AS header_sec_ch_ua_platform,
       h['sec-fetch-dest'] AS header_sec_fetch_dest,
       h['sec-fetch-mode'] AS header_sec_fetch_mode,
       h['sec-fetch-site'] AS header_sec_fetch_site,
       h['user-agent'] AS header_user_agent,
       h['cache-control'] AS header_cache_control,
       h['cloudfront-viewer-header-count'] AS header_cloudfront_viewer_header_count,
       h['cloudfront-viewer-header-order'] AS header_cloudfront_viewer_header_order,
       h['pragma'] AS header_pragma,
       h['x-amz-cf-id'] AS header_x_amz_cf_id,
       h['origin'] AS header_origin,
       h['if-range'] AS header_if_range,
       h['sec-fetch-user'] AS header_sec_fetch_user,
       h['upgrade-insecure-requests'] AS header_upgrade_insecure_requests
FROM newest
