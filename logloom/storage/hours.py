"""Hourly partitioned tables, which let jobs that look back at their own output read only the relevant hours."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame

from logloom.functions.sql import identifier
from logloom.functions.times import DAY, HOUR, utc_date
from logloom.operators.frames import summarize, with_columns
from logloom.storage.tables import EVENT_DATE, Layout, Load, Table

EVENT_HOUR = "event_hour"

# Filtering on more time ranges than this is slow, so the closest ranges are merged.
_MAX_RANGES = 32


def hour_partition(time_expr: str) -> str:
    """Return a SQL expression for the name of the hourly partition that contains ``time_expr``."""
    return f"concat('{EVENT_DATE}=', {utc_date(time_expr)}, '/{EVENT_HOUR}=', {_hour_of_day(time_expr)})"


def with_event_hour(rows: DataFrame, time_column: str) -> DataFrame:
    """Add ``EVENT_HOUR``, the UTC hour of the day."""
    return with_columns(rows, **{EVENT_HOUR: _hour_of_day(identifier(time_column))})


def append_by_hour(table: Table, rows: DataFrame, load: Load, time_column: str) -> None:
    """Append rows to a table partitioned by event date and hour."""
    table.append(
        with_event_hour(rows, time_column), load, Layout(time_column, [EVENT_HOUR])
    )


def read_near_event_times(
    table: Table, events_df: DataFrame, time_expr: str, within_seconds: int = 0
) -> DataFrame:
    """Read a superset of the stored rows within ``within_seconds`` of any event's ``time_expr``.

    Only the relevant hourly partitions are read, and the time range needed from each is pushed down to the scan.
    Uncommitted loads are excluded, so a retried batch does not read its own output.
    """
    windows_df = events_df.selectExpr(
        f"unix_seconds({time_expr}) - {within_seconds} AS first",
        f"unix_seconds({time_expr}) + {within_seconds} AS last",
    )
    hourly_bounds = summarize(
        windows_df.selectExpr(
            "*", f"explode(sequence(first - pmod(first, {HOUR}), last, {HOUR})) AS hour"
        ),
        [f"{hour_partition('timestamp_seconds(hour)')} AS name"],
        first="min(greatest(first, hour))",
        last=f"max(least(last, hour + {HOUR - 1}))",
    ).collect()
    time_column = identifier(table.layout().time_column)
    conditions = [
        f"{time_column} >= timestamp_seconds({first}) AND {time_column} < timestamp_seconds({last + 1})"
        for first, last in _coalesce_ranges(
            sorted((hour["first"], hour["last"]) for hour in hourly_bounds)
        )
    ]
    stored_df = table.read((hour["name"] for hour in hourly_bounds), finished_only=True)
    return stored_df.filter(" OR ".join(conditions) or "false").drop(
        EVENT_HOUR, EVENT_DATE
    )


def _hour_of_day(time_expr: str) -> str:
    return f"int(pmod(unix_seconds({time_expr}), {DAY}) div {HOUR})"


def _coalesce_ranges(ranges: Sequence[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge the sorted ``ranges`` into at most ``_MAX_RANGES`` covering ranges, split at the widest gaps."""
    split_indices = sorted(
        range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
    )[: _MAX_RANGES - 1]
    return [
        (ranges[start][0], ranges[end - 1][1])
        for start, end in pairwise(sorted({0, *split_indices, len(ranges)}))
    ]
