SELECT * EXCLUDE (file_path, envelope_time) FROM waf_events WHERE delivery_id IS NOT NULL AND timestamp IS NOT NULL
