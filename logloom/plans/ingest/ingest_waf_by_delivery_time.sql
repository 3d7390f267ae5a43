SELECT * EXCLUDE (file_path, envelope_time) REPLACE (envelope_time AS timestamp)
FROM waf_events WHERE envelope_time IS NOT NULL
