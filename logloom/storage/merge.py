"""Operations that rewrite stored rows: merges by key, compaction and retention."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from logloom.functions.sql import identifier, identifiers
from logloom.functions.times import utc_date
from logloom.operators.frames import cached, with_columns
from logloom.storage.hours import EVENT_HOUR, hour_partition, with_event_hour
from logloom.storage.tables import EVENT_DATE, LOAD_ID, Layout, Load, Table

KEY_BUCKET = "key_bucket"

_COMPACTED = "compacted"

# Reduces the union of existing rows and changes, which have the same columns, to the rows to write.
CombineFn = Callable[[DataFrame], DataFrame]


def date_partitions(
    table: Table, start_date: date = date.min, end_date: date = date.max
) -> list[str]:
    """List the table's event date partitions from ``start_date`` to ``end_date``, inclusive."""
    return [
        name
        for name in table.partitions()
        if f"{EVENT_DATE}={start_date}" <= name <= f"{EVENT_DATE}={end_date}"
    ]


def merge_by_date(
    table: Table,
    changes_df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    combine_fn: CombineFn,
    load: Load | None = None,
    lookback_start: str | None = None,
    *,
    hourly: bool = False,
) -> None:
    """Merge changes into a table partitioned by date, or by hour if ``hourly``, rewriting only affected partitions.

    If the time column is not part of the key, existing rows are matched on the table's key columns,
    which must not be null. ``lookback_start``, a timestamp expression over the changes, limits that
    search to rows at or after its earliest value.
    """
    time_expr = identifier(time_column)
    partition_expr = (
        hour_partition(time_expr)
        if hourly
        else f"concat('{EVENT_DATE}=', {utc_date(time_expr)})"
    )

    def get_affected_partitions() -> DataFrame:
        affected_df = (
            changes_df
            if time_column in keys
            else _read_matching_rows(table, changes_df, keys, lookback_start)
        )
        return affected_df.selectExpr(partition_expr)

    def merge_rows(df: DataFrame) -> DataFrame:
        return (
            with_event_hour(combine_fn(df), time_column) if hourly else combine_fn(df)
        )

    if not table.has(load):
        _rewrite_partitions(
            table,
            changes_df,
            get_affected_partitions,
            merge_rows,
            Layout(time_column, [EVENT_HOUR] if hourly else []),
            load,
        )


def _read_matching_rows(
    table: Table, changes_df: DataFrame, keys: Sequence[str], lookback_start: str | None
) -> DataFrame:
    if lookback_start:
        start_date, start_micros = changes_df.selectExpr(
            f"min({utc_date(lookback_start)})", f"min(unix_micros({lookback_start}))"
        ).first()
        time_filter = f"{identifier(table.layout().time_column)} >= timestamp_micros({start_micros or 0})"
        existing_df = table.read(date_partitions(table, start_date or date.max)).filter(
            time_filter
        )
    else:
        existing_df = table.read()
    return existing_df.join(
        changes_df.selectExpr(*map(identifier, keys)).distinct(),
        list(keys),
        "left_semi",
    )


def merge_by_key(
    table: Table,
    changes_df: DataFrame,
    keys: Sequence[str],
    combine_fn: CombineFn,
    buckets: int,
) -> None:
    """Merge changes into a table partitioned by key hash, rewriting only the affected buckets.

    A table's number of buckets must never change.
    """
    bucket_expr = f"int(pmod(xxhash64({identifiers(keys)}), {buckets}))"

    def get_affected_partitions() -> DataFrame:
        return changes_df.selectExpr(f"concat('{KEY_BUCKET}=', {bucket_expr})")

    def merge_rows(df: DataFrame) -> DataFrame:
        return with_columns(combine_fn(df), **{KEY_BUCKET: bucket_expr})

    _rewrite_partitions(
        table,
        changes_df,
        get_affected_partitions,
        merge_rows,
        Layout(partition_by=[KEY_BUCKET]),
    )


def _rewrite_partitions(
    table: Table,
    changes_df: DataFrame,
    get_affected_partitions: Callable[[], DataFrame],
    merge_rows: CombineFn,
    layout: Layout,
    load: Load | None = None,
) -> None:
    """Overwrite the affected partitions with ``merge_rows`` applied to their existing rows and the changes."""
    if not table.partitions():
        table.replace([], merge_rows(changes_df), load, layout)
        return
    with cached(changes_df):
        partitions = [
            name
            for (name,) in get_affected_partitions().distinct().collect()
            if table.folder.has(name)
        ]
        existing_df = table.read(partitions).drop(EVENT_DATE, *layout.partition_by)
        table.replace(
            partitions, merge_rows(existing_df.unionByName(changes_df)), load, layout
        )


def maintain(
    table: Table, retention_cutoff: date = date.min, *, drop_repeats: bool = False
) -> None:
    """Drop the date partitions before ``retention_cutoff`` and compact the rest.

    With ``drop_repeats``, rows are also deduplicated on all columns. Partitions with no new loads since
    their last compaction of the same kind are skipped. Only the folders of committed loads are rewritten,
    so a stream can keep appending concurrently and can retry an interrupted batch.

    A table without a primary time column, such as the quarantine, does not support retention. Only its new loads
    are compacted, unless ``drop_repeats`` is set.
    """
    is_date_partitioned = table.layout().time_column is not None
    if not is_date_partitioned and (retention_cutoff > date.min or not table.exists()):
        raise ValueError(
            f"there is no table with a primary time at {table.folder.path}"
        )
    load_kind = f"{_COMPACTED}-distinct" if drop_repeats else _COMPACTED
    expired_partitions = [
        name
        for name in date_partitions(table)
        if name < f"{EVENT_DATE}={retention_cutoff}"
    ]
    folders_to_compact = []
    for name in (
        date_partitions(table, retention_cutoff) if is_date_partitioned else [""]
    ):
        folders = table.load_folders([name])
        if new_folders := [
            folder for folder in folders if f"{LOAD_ID}={load_kind}-" not in folder
        ]:
            folders_to_compact += (
                folders if is_date_partitioned or drop_repeats else new_folders
            )
    if expired_partitions or folders_to_compact:
        df = table.read(folders_to_compact)
        table.replace(
            [*expired_partitions, *folders_to_compact],
            df.distinct() if drop_repeats else df,
            Load(kind=load_kind),
        )
