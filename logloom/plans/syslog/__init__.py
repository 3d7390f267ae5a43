"""Syslog record processing and reports on successfully parsed messages."""
