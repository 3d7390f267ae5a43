SELECT * FROM process_syslog_records
