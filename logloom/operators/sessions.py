"""Sessionization: splits each key's events into sessions wherever inactivity exceeds a gap threshold.

A window over a key's events would put all of them into one task. Instead, events are pre-aggregated into
time slices as wide as the gap. A session boundary cannot fall within a slice, so the window runs over
slices only, and their number depends on the time range rather than on the event volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from logloom.functions.sql import identifiers
from logloom.functions.times import time_bucket
from logloom.operators.frames import summarize, with_columns


def time_slice(gap_seconds: int) -> str:
    """Return a SQL expression for the time slice that contains a row's ``timestamp``."""
    return time_bucket("timestamp", gap_seconds)


def spans(
    events: DataFrame, by: Sequence[str], gap_seconds: int, **measures: str
) -> DataFrame:
    """Aggregate events per group and ``slice`` into ``started_at``, ``ended_at`` and the given ``measures``."""
    return summarize(
        events,
        [*by, f"{time_slice(gap_seconds)} AS slice"],
        started_at="min(timestamp)",
        ended_at="max(timestamp)",
        **measures,
    )


def with_session_gaps(
    spans: DataFrame, keys: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Add ``previous_end``, the latest end time of a key's preceding spans, and the ``after_gap`` flag.

    ``after_gap`` is true if the inactivity exceeds ``gap_seconds``, and null for a key's first span. Spans may overlap.
    """
    preceding_window = (
        f"{_window_spec(keys)} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    with_previous_end = with_columns(
        spans, previous_end=f"max(ended_at) OVER ({preceding_window})"
    )
    inactivity_micros = "unix_micros(started_at) - unix_micros(previous_end)"
    return with_columns(
        with_previous_end, after_gap=f"{inactivity_micros} > {gap_seconds * 1_000_000}"
    )


def sessionize_spans(
    spans: DataFrame, keys: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Add ``session_start``, which together with ``keys`` identifies each span's session."""
    session_start_expr = "if(coalesce(after_gap, true), started_at, NULL)"
    sessionized = with_columns(
        with_session_gaps(spans, keys, gap_seconds),
        session_start=f"max({session_start_expr}) OVER ({_window_spec(keys)})",
    )
    return sessionized.drop("previous_end", "after_gap")


def _window_spec(keys: Sequence[str]) -> str:
    return f"PARTITION BY {identifiers(keys)} ORDER BY started_at"
