"""Structured Streaming jobs.

Each ``start_*`` function takes streaming DataFrames or a folder to watch, writes to a warehouse, and returns
the running query. The query stops after processing all available data, or runs indefinitely if given an
``interval``. Processing is exactly-once across restarts at any point, and late data is never dropped.

Each ``stream_*`` job replays a landing folder through one of these queries into an empty warehouse and
returns the rows it wrote.
"""
