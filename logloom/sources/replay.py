"""Replay archived tables through a streaming job, to rebuild its tables or test a change."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from logloom.session import run_concurrently
from logloom.sources.landing import ROW_ID_COLUMNS, LandingReader
from logloom.storage.folders import create_scratch_folder

# For each streamed table, a non-null integer expression that increases with arrival time.
ARRIVAL_ORDER = {
    **ROW_ID_COLUMNS,
    "syslog_records": "unix_micros(arrived_at)",
    "waf_log": "unix_micros(timestamp)",
}


def split_into_ranges(
    df: DataFrame, order_expr: str, num_ranges: int
) -> list[DataFrame]:
    """Split ``df`` into ``num_ranges`` consecutive ranges of the integer expression ``order_expr``."""
    ((min_value, max_value),) = df.selectExpr(
        f"coalesce(min({order_expr}), 0)", f"coalesce(max({order_expr}), 0)"
    ).collect()
    bounds = [
        min_value + (max_value - min_value + 1) * i // num_ranges
        for i in range(num_ranges + 1)
    ]
    return [
        df.filter(f"{order_expr} >= {low} AND {order_expr} < {high}")
        for low, high in zip(bounds, bounds[1:])
    ]


def replay(
    archive: LandingReader,
    tables: Sequence[str],
    start_query: Callable[..., StreamingQuery],
    num_chunks: int = 2,
) -> Callable[[], None]:
    """Replay the tables in ``num_chunks`` chunks, running the job incrementally after each one.

    ``start_query`` takes one stream per table and starts a query that terminates once it has caught up, so the
    job stops and resumes from its checkpoint between chunks. Returns a function that reruns the job.
    """
    return replay_files(
        archive,
        tables,
        lambda landing: start_query(*map(landing.stream, tables)),
        num_chunks,
    )


def replay_files(
    archive: LandingReader,
    tables: Sequence[str],
    start_query: Callable[[LandingReader], StreamingQuery],
    num_chunks: int = 2,
) -> Callable[[], None]:
    """Like ``replay``, for a job that discovers files itself: ``start_query`` takes the landing folder's reader."""
    landing = LandingReader(archive.spark, create_scratch_folder(archive.spark))

    def run_query() -> None:
        start_query(landing).awaitTermination()

    def append_chunk(name: str, chunk_df: DataFrame) -> None:
        chunk_df.write.mode("append").parquet(landing.path(name))

    for chunks in zip(
        *(
            split_into_ranges(archive.table(name), ARRIVAL_ORDER[name], num_chunks)
            for name in tables
        )
    ):
        run_concurrently(
            archive.spark,
            [
                partial(append_chunk, name, chunk_df)
                for name, chunk_df in zip(tables, chunks)
            ],
        )
        run_query()
    return run_query
