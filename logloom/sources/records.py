"""The common representation of raw input after it is split into individual records.

Functions that build records accept an optional ``MetricsCollector``, which counts them as ``records`` at the source.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from logloom.operators.frames import MetricsCollector, with_columns
from logloom.storage.folders import materialize

TEXT_COLUMN = "_text"
ERROR_COLUMN = "_fault"
RAW_COLUMN = "_raw"
# The column holding the source file path, for input read from log files.
FILE_PATH = "file_path"

# The error code for input that matches no feed.
UNROUTED = "unrouted"


@dataclass(frozen=True)
class Records:
    """One row per raw record, batch or streaming, independent of the delivery method.

    Attributes:
        frame: Holds the record in ``TEXT_COLUMN``. Input that could not be split into records also gets a
            row, with a null ``TEXT_COLUMN`` and the reason in ``ERROR_COLUMN``. ``RAW_COLUMN`` is written to
            the quarantine if the row is rejected. Feeds can reference any other column as ``@name``.
        source: The source name recorded in the quarantine.
        position: One to three columns that identify a record: an input ID and positions within that input.
        kept: Passthrough columns that are stored with the typed row.
        has_unrouted: Whether the rows include all of the source's ``UNROUTED`` input.
        originals: Set when many records come from one large payload. ``RAW_COLUMN`` of a record with a position
            is then only a reference, and this DataFrame maps ``source_id`` and ``raw`` to the ``original``.
    """

    frame: DataFrame
    source: str
    position: tuple[str, ...]
    kept: tuple[str, ...] = ()
    has_unrouted: bool = False
    originals: DataFrame | None = None

    def with_originals(self, quarantine_df: DataFrame) -> DataFrame:
        """Replace references in the ``raw`` column of quarantine entries with the original payloads."""
        if self.originals is None:
            return quarantine_df
        # Materialized entries have a known size, so Spark can avoid shuffling all originals to find a few matches.
        quarantine_df = materialize(quarantine_df)
        join_keys = ["source_id", "raw"]
        referenced_df = self.originals.join(
            quarantine_df.filter("record_pos IS NOT NULL"), join_keys, "left_semi"
        )
        joined_df = quarantine_df.join(referenced_df.distinct(), join_keys, "left")
        return with_columns(joined_df, raw="coalesce(original, raw)").select(
            quarantine_df.columns
        )


def origin_columns(raw_df: DataFrame) -> tuple[str, ...]:
    """Return the lineage columns carried by stored and quarantined records: ``FILE_PATH``, if the input has it."""
    return (FILE_PATH,) if FILE_PATH in raw_df.columns else ()


def line_records(lines: DataFrame, metrics: MetricsCollector | None = None) -> Records:
    """Build records from a stream of log lines with ``record_id``, ``arrived_at`` and ``line`` columns."""
    if metrics:
        lines = metrics.watch(lines, records="1")
    passthrough_columns = ("arrived_at", *origin_columns(lines))
    records_df = lines.selectExpr(
        "record_id",
        *passthrough_columns,
        f"line AS {TEXT_COLUMN}",
        f"string(NULL) AS {ERROR_COLUMN}",
        f"line AS {RAW_COLUMN}",
    )
    return Records(records_df, "cdn_records", ("record_id",), passthrough_columns)
