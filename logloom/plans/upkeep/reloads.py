"""Reprocess a date range of a stored table after its feed declaration changes."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import replace
from datetime import date, datetime, time
from importlib.resources import files
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from logloom.feeds import FEEDS
from logloom.feeds.declaration import Derived, Feed
from logloom.feeds.normalize import normalize, quarantine_entry, quarantine_position
from logloom.functions.sql import literal
from logloom.operators.frames import cached
from logloom.operators.lookup import lookup_join
from logloom.operators.period import Period
from logloom.plans.ingest.loading import (
    prepare_for_storage,
    load_new_files,
    read_typed_rows,
)
from logloom.plans.logs import Logs, MissingRawInputError
from logloom.sources.landing import ROW_ID_COLUMNS
from logloom.sources.records import UNROUTED, Records
from logloom.storage.folders import materialize, materialize_with_count
from logloom.storage.merge import date_partitions
from logloom.storage.quarantine import BAD_TIME, QUARANTINE, QUARANTINE_LAYOUT
from logloom.storage.tables import ConcurrentModificationError, Load, Table, Warehouse

DEFAULT_FIRST_DATE = date(2024, 2, 29)

# Join key identifying a quarantine entry's feed and record. A struct makes the field comparisons null-safe.
_QUARANTINE_KEY = "struct(feed, source_id, record_pos, piece_pos) AS _key"


def reload_dates(
    logs: Logs,
    warehouse: Warehouse,
    feed: Feed,
    first: date,
    last: date = date.max,
    *,
    keeps_times: bool = False,
) -> Table:
    """Rebuild a feed's date partitions from ``first`` to ``last`` using its updated declaration.

    Each partition is replaced in full. Other partitions are not rewritten and return null for new columns. Only
    previously ingested files are reread, so a later ingest still loads each new file exactly once. Set
    ``keeps_times`` if the change preserves stored event times, to parse only the source rows of those dates and
    of rejected records.

    Newly valid events are removed from quarantine, and events dropped from the table are quarantined. Steps are
    ordered so that an interruption may leave an event in both places but never loses it; a rerun completes the work.
    """
    table = warehouse.table(feed.name)
    quarantine = warehouse.table(QUARANTINE)
    load_ids = set(table.input_loads())
    if not load_ids or load_ids != {
        Load(logs.load.name, index).id for index in range(len(load_ids))
    }:
        raise MissingRawInputError(
            f"the table {feed.name} was not filled from {logs.load.name} alone"
        )
    source = logs.source_of_feed[feed.name]
    target_partitions = date_partitions(table, first, last)
    ingested_logs = logs.loaded_so_far(warehouse, source, len(load_ids))
    if keeps_times:
        rejected = _read_quarantine_entries(quarantine, source).filter(
            f"_key.feed = {literal(feed.name)} OR reason = '{UNROUTED}'"
        )
        source_df = _find_source_rows(
            ingested_logs.table(source),
            ROW_ID_COLUMNS[source],
            table.read(target_partitions),
            rejected,
        )
        ingested_logs = ingested_logs.with_table(source, source_df)
    records = ingested_logs.dealt_out(source).records(feed.name)
    period = Period(datetime.combine(first, time.min), datetime.combine(last, time.max))
    reloaded_df, layout = prepare_for_storage(
        period.in_range(normalize(records, feed), feed.primary.name), feed, records.kept
    )

    key_expr = (
        f"struct({literal(feed.name)} AS feed, {quarantine_position(records)}) AS _key"
    )
    with cached(reloaded_df):
        dropped_keys = (
            table.read(target_partitions)
            .selectExpr(key_expr)
            .join(reloaded_df.selectExpr(key_expr), "_key", "left_anti")
        )
        _quarantine_records(quarantine, records, feed, dropped_keys)
        if set(table.input_loads()) != load_ids:
            raise ConcurrentModificationError(
                f"the table {feed.name} took a load while it was being reloaded"
            )
        table.replace(target_partitions, reloaded_df, layout=layout)
    _release(
        quarantine,
        records.source,
        table.read(date_partitions(table, first, last)).selectExpr(key_expr),
    )
    return table


def _find_source_rows(
    raw: DataFrame, id_column: str, stored: DataFrame, rejected: DataFrame
) -> DataFrame:
    """Return a superset of the raw rows that produced the given stored rows and quarantine entries.

    IDs increase with arrival time, so a date range can be covered by an ID range filter instead of a join.
    """
    min_id, max_id = stored.selectExpr(
        f"coalesce(min({id_column}), 1)", f"coalesce(max({id_column}), 0)"
    ).first()
    in_range = f"({id_column} >= {min_id} AND {id_column} <= {max_id})"
    rejected_ids = rejected.selectExpr(
        f"try_cast(_key.source_id AS bigint) AS {id_column}"
    ).distinct()
    return raw.filter(in_range).union(
        lookup_join(
            raw.filter(f"NOT {in_range}"), rejected_ids, [id_column], "left_semi"
        )
    )


def _read_quarantine_entries(quarantine: Table, source: str) -> DataFrame:
    return (
        quarantine.read()
        .filter(f"source = {literal(source)}")
        .selectExpr("reason", _QUARANTINE_KEY)
    )


def _quarantine_records(
    quarantine: Table, records: Records, feed: Feed, keys: DataFrame
) -> None:
    """Quarantine the records matching ``keys``, which no longer have a valid timestamp in the reloaded date range."""
    new_keys, new_key_count = materialize_with_count(
        keys.join(
            _read_quarantine_entries(quarantine, records.source), "_key", "left_anti"
        )
    )
    if new_key_count:
        entry_expr = quarantine_entry(records, literal(feed.name), literal(BAD_TIME))
        entries = records.frame.selectExpr(f"inline(array({entry_expr}))").selectExpr(
            "*", _QUARANTINE_KEY
        )
        new_entries = entries.join(new_keys, "_key", "left_semi").drop("_key")
        quarantine.append(records.with_originals(new_entries), layout=QUARANTINE_LAYOUT)


def _release(quarantine: Table, source: str, keys: DataFrame) -> None:
    """Delete the quarantine entries matching ``keys``, rewriting only the affected partitions."""
    recovered_df = materialize(
        _read_quarantine_entries(quarantine, source).join(keys, "_key", "left_semi")
    )
    reasons = recovered_df.select("reason").distinct().collect()
    if affected_folders := quarantine.load_folders(
        f"source={source}/reason={reason}" for (reason,) in reasons
    ):
        remaining_df = (
            quarantine.read(affected_folders)
            .selectExpr("*", _QUARANTINE_KEY)
            .join(recovered_df, "_key", "left_anti")
        )
        quarantine.replace(affected_folders, remaining_df.drop("_key"))


def reingest_changed_transform(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: str = "packager_egress",
    changes: Mapping[str, Any] | None = None,
    first: date = DEFAULT_FIRST_DATE,
    last: date = date.max,
) -> DataFrame:
    """Ingest a feed as ``transform_version`` 1, then reload a date range with an updated declaration.

    ``changes`` defaults to ``packager_egress_changes.json``, which accepts timestamps with a UTC offset and
    extracts the zone and cache status into separate columns. It preserves stored event times; other changes
    to the primary time column may not, and so cause all input to be reparsed.
    """
    keeps_times = changes is None
    if changes is None:
        changes = json.loads(
            files(__package__).joinpath("packager_egress_changes.json").read_text()
        )
    logs = Logs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    original = replace(
        FEEDS[feed], columns=[Derived("transform_version", "1"), *FEEDS[feed].columns]
    )
    revised = original.revised(changes)
    load_new_files(logs, warehouse, [original])
    reload_dates(
        logs,
        warehouse,
        revised,
        first,
        last,
        keeps_times=keeps_times or revised.primary == original.primary,
    )
    return read_typed_rows(warehouse, revised)
