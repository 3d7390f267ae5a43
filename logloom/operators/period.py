"""The time range of a report."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from logloom.functions.sql import as_utc, identifier, literal

# Partition column of stored logs: the UTC date of their primary timestamp.
EVENT_DATE = "event_date"


@dataclass(frozen=True)
class Period:
    """An event-time range with inclusive bounds. A missing bound leaves that side unbounded."""

    start: datetime | None = None
    end: datetime | None = None

    def in_range(self, df: DataFrame, time_column: str = "timestamp") -> DataFrame:
        """Filter rows to the time range, pruning date partitions when reading a stored table."""
        for comparison, bound in ((">=", self.start), ("<=", self.end)):
            if bound is not None:
                df = df.filter(
                    f"{identifier(time_column)} {comparison} {literal(bound)}"
                )
                if EVENT_DATE in df.columns:
                    df = df.filter(
                        f"{EVENT_DATE} {comparison} {literal(as_utc(bound).date())}"
                    )
        return df


ALL_TIME = Period()
