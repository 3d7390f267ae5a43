"""Ingestion jobs that load raw input into typed tables and quarantine rejected records."""
