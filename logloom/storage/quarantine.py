"""Quarantine for rejected input, populated in the same pass that produces the typed rows."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame

from logloom.functions.sql import literal
from logloom.operators.frames import cached
from logloom.sources.records import FILE_PATH, UNROUTED
from logloom.storage.tables import Layout, Load, Warehouse

QUARANTINE = "quarantine"
QUARANTINE_LAYOUT = Layout(partition_by=("source", "reason"))
# Struct column holding the quarantine entry for a rejected row; null for accepted rows.
REJECT_COLUMN = "_reject"
BAD_TIME = "bad_time"
BAD_FILE = "bad_file"


def malformed(*feeds: str) -> dict[str, str]:
    """Return named filter conditions for rejects that were routed to one of ``feeds`` but do not match its format."""
    reason_filter = f"reason NOT IN ('{BAD_TIME}', '{UNROUTED}')"
    return {
        f"{feed}/malformed": f"feed = {literal(feed)} AND {reason_filter}"
        for feed in feeds
    }


def quarantine_shares(*feeds: str) -> dict[str, str]:
    """Return named filter conditions that together cover every record rejected by ``feeds``."""
    bad_time_conditions = {
        f"{feed}/{BAD_TIME}": f"feed = {literal(feed)} AND reason = '{BAD_TIME}'"
        for feed in feeds
    }
    return malformed(*feeds) | bad_time_conditions


def unrouted(source: str) -> dict[str, str]:
    """Return the named filter condition for records from ``source`` that match no feed."""
    return {f"{source}/{UNROUTED}": f"reason = '{UNROUTED}'"}


def quarantine(
    warehouse: Warehouse, entries: DataFrame, load: Load, conditions: Mapping[str, str]
) -> None:
    """Append entries to the quarantine table, which is partitioned by source and reason.

    ``conditions`` maps the name of each subset of the load's rejects covered by ``entries`` to its SQL filter.
    Each subset is written only once, even if several jobs process it.
    """
    load_conditions = {
        load.part(name): condition for name, condition in conditions.items()
    }
    warehouse.table(QUARANTINE).append_shares(
        entries, load_conditions, QUARANTINE_LAYOUT
    )


def quarantine_files(
    warehouse: Warehouse, files: DataFrame, source: str, load: Load
) -> None:
    """Append a ``BAD_FILE`` entry for each file with a non-null ``problem``, storing the problem in ``raw``."""
    entries = files.filter("problem IS NOT NULL").selectExpr(
        f"{literal(source)} AS source",
        f"{FILE_PATH} AS source_id",
        f"'{BAD_FILE}' AS reason",
        "problem AS raw",
        FILE_PATH,
    )
    quarantine(warehouse, entries, load, {BAD_FILE: "true"})


@dataclass(frozen=True)
class ParseResult:
    """Accepted rows, the ``REJECT_COLUMN`` contents of rejected rows, and the count of each."""

    accepted: DataFrame
    rejected: DataFrame
    n_accepted: int
    n_rejected: int


@contextmanager
def told_apart(rows: DataFrame) -> Iterator[ParseResult]:
    """Split rows into accepted and rejected on ``REJECT_COLUMN``, caching them until the context exits."""
    # Pack the columns into a struct: Spark caches a struct by copying its bytes instead of encoding each column.
    packed = rows.selectExpr(
        f"{REJECT_COLUMN} IS NULL AS _ok",
        f"struct(* EXCEPT ({REJECT_COLUMN})) AS _row",
        REJECT_COLUMN,
    )
    with cached(packed):
        (counts,) = packed.selectExpr("count_if(_ok)", "count_if(NOT _ok)").collect()
        yield ParseResult(
            packed.filter("_ok").selectExpr("_row.*"),
            packed.filter("NOT _ok").selectExpr(f"{REJECT_COLUMN}.*"),
            *counts,
        )
