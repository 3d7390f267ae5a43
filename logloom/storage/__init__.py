"""Storage for job output: partitioned Parquet tables with idempotent loads, and scratch space."""
