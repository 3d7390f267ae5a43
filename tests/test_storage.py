"""Tests that tables are plain Parquet folders with idempotent loads, crash recovery and no file loss."""

from __future__ import annotations

import re
from datetime import date
from itertools import count
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import duckdb
import pyarrow.parquet
import pytest

from logloom.storage.folders import (
    CHECKPOINT_DIR_KEY,
    materialize,
    create_scratch_folder,
)
from logloom.storage.hours import append_by_hour, read_near_event_times
from logloom.storage.merge import maintain, merge_by_date
from logloom.storage.tables import (
    REPLACED,
    ConcurrentModificationError,
    Layout,
    Load,
    Table,
    Warehouse,
    safe_partition_value,
)
from tests.builders import at
from tests.compare import plan_of, collect_rows, get_scan_metric
from tests.stops import Stop, crash_after_renames, crash_before_commit

DAY = 86_400
TIME_LAYOUT = Layout("t")


@pytest.fixture
def events(spark):
    def create_events_df(*rows):
        schema = pyarrow.schema(
            {"key": pyarrow.string(), "t": pyarrow.timestamp("us", "UTC")}
        )
        return spark.createDataFrame(
            pyarrow.Table.from_pylist(
                [{"key": key, "t": at(seconds)} for key, seconds in rows], schema
            )
        )

    return create_events_df


def list_parquet_files(folder: str) -> set[Path]:
    return set(Path(folder).rglob("*.parquet"))


def read_verified_keys(table: Table) -> list[str]:
    """Return the table's sorted keys, asserting that ``Table.read``, Spark, Arrow and DuckDB all agree."""
    folder = table.folder.path
    keys = sorted(row.key for row in table.read().collect())
    assert sorted(row.key for row in table.spark.read.parquet(folder).collect()) == keys
    if keys:
        assert sorted(pyarrow.parquet.read_table(folder)["key"].to_pylist()) == keys
        assert (
            sorted(
                key
                for (key,) in duckdb.sql(
                    f"SELECT key FROM '{folder}/**/*.parquet'"
                ).fetchall()
            )
            == keys
        )
    return keys


def test_load_is_idempotent_across_runs_and_after_compaction(spark, events, warehouse):
    for load_number in (0, 1, 2, 1, 2):
        Warehouse(spark, warehouse.path).table("t").append(
            events((str(load_number), 0)), Load("in", load_number), TIME_LAYOUT
        )
    table = warehouse.table("t")
    maintain(table)
    table.append(events(("0", 0)), Load("in", 0), TIME_LAYOUT)
    assert read_verified_keys(table) == ["0", "1", "2"]


def test_retry_replaces_uncommitted_load_in_all_date_partitions(events, warehouse):
    table = warehouse.table("t")
    table.append(events(("a", 0)), layout=TIME_LAYOUT)
    with crash_before_commit("t"), pytest.raises(Stop):
        table.append(events(("b", 0), ("gone", DAY)), Load("in"), TIME_LAYOUT)
    maintain(table)
    assert [row.key for row in table.read(finished_only=True).collect()] == ["a"]
    table.append(events(("b", 0)), Load("in"), TIME_LAYOUT)
    assert read_verified_keys(table) == ["a", "b"]


def test_metadata_written_per_load_does_not_grow(events, warehouse):
    def snapshot_metadata_files() -> set[tuple]:
        files = (
            file
            for file in Path(warehouse.path).rglob("*")
            if file.is_file() and ".parquet" not in file.name
        )
        return {(file, file.stat().st_mtime_ns, file.stat().st_size) for file in files}

    table, metadata_sizes = warehouse.table("t"), []
    for load_number in range(12):
        before = snapshot_metadata_files()
        table.append(
            events(("a", load_number * DAY)), Load("stream", load_number), TIME_LAYOUT
        )
        metadata_sizes.append(
            sorted(size for *_, size in snapshot_metadata_files() - before)
        )
    assert metadata_sizes[1] == metadata_sizes[-1] and sum(metadata_sizes[-1]) < 20


def test_schema_evolution_allows_new_columns_but_rejects_type_and_primary_time_changes(
    spark, events, warehouse
):
    table = warehouse.table("t")
    table.append(events(("a", 0)), layout=TIME_LAYOUT)
    table.append(events(("b", DAY)).selectExpr("*", "1 AS extra"), layout=TIME_LAYOUT)
    for df in (table.read(), spark.read.parquet(table.folder.path)):
        assert sorted(df.select("key", "extra").collect()) == [("a", None), ("b", 1)]
    with pytest.raises(TypeError, match="extra"):
        table.append(
            events(("c", 0)).selectExpr("*", "'1' AS extra"), layout=TIME_LAYOUT
        )
    with pytest.raises(ValueError, match="primary time"):
        table.append(events(("c", 0)))
    assert read_verified_keys(table) == ["a", "b"]


def test_empty_table_stores_primary_time_in_column_metadata(spark, events, warehouse):
    table = warehouse.table("t")
    table.append(events(), layout=TIME_LAYOUT)
    assert spark.read.parquet(table.folder.path).schema["t"].metadata == {
        "primary_time": True
    }
    assert read_verified_keys(table) == []
    warehouse.table("copy").append(table.read())
    assert (
        table.layout().time_column,
        warehouse.table("copy").layout().time_column,
    ) == ("t", None)


def test_read_between_prunes_date_partitions(spark, events, warehouse, setting):
    setting("spark.sql.maxMetadataStringLength", "2000")
    warehouse.table("db.t").append(
        events(*((str(day), day * DAY) for day in range(5))), layout=TIME_LAYOUT
    )
    df = Table(spark, f"{warehouse.path}/db.t").read_between(at(DAY + 1), at(3 * DAY))
    assert get_scan_metric(df, "numFiles") == 3
    assert sorted(row.key for row in df.collect()) == ["2", "3"]
    assert re.search(
        r"\(1 paths\).*PartitionFilters: \[[^]]*>= 2024-03-03[^]]*<= 2024-03-05",
        plan_of(df),
    )
    assert warehouse.table("db.t").read_between(at(-9 * DAY), at(-8 * DAY)).count() == 0


def test_output_files_are_independent_of_task_count_and_sorted_by_time(
    events, warehouse
):
    df = events(
        *((str(n % 2), n % 4 * DAY + n * 7919 % 5000) for n in range(2000))
    ).repartition(32)
    warehouse.table("t").append(df, layout=Layout("t", ["key"]))
    times_per_file = [
        pyarrow.parquet.ParquetFile(file).read()["t"].to_pylist()
        for file in list_parquet_files(warehouse.path)
    ]
    assert len(times_per_file) == 4 and all(
        times == sorted(times) for times in times_per_file
    )


def test_distinct_strings_get_distinct_partition_values(spark):
    texts = ["", "a b", "a/b", "a_b", "x" * 200, "x" * 201]
    values = (
        spark.createDataFrame([(text,) for text in texts], "text string")
        .selectExpr(safe_partition_value("text"))
        .collect()
    )
    assert (
        len(set(values)) == len(texts)
        and ("a_b",) in values
        and all(0 < len(value) < 100 for (value,) in values)
    )


def test_lookback_scans_only_hours_near_event_times(events, warehouse):
    table = warehouse.table("t")
    append_by_hour(
        table,
        events(*(("a", second) for second in range(0, DAY, 60))),
        Load("day"),
        "t",
    )
    nearby_df = read_near_event_times(
        table, events(("now", DAY - 3600), ("late", 7300)), "t", 60
    )
    assert sorted(row["t"] for row in collect_rows(nearby_df)) == [
        at(n) for n in (7260, 7320, DAY - 3660, DAY - 3600, DAY - 3540)
    ]
    assert len(nearby_df.inputFiles()) == 3
    assert read_near_event_times(table, events(), "t").count() == 0


def test_invalid_names_and_missing_tables_raise(warehouse):
    with pytest.raises(ValueError):
        warehouse.table("../elsewhere")
    with pytest.raises(FileNotFoundError):
        warehouse.table("absent").read()


def test_merge_rewrites_only_affected_date_partitions(events, warehouse):
    def get_latest_per_key(df):
        return df.groupBy("key").agg({"t": "max"}).toDF("key", "t")

    table = warehouse.table("t")
    merge_by_date(
        table, events(("moves", 0), ("stays", DAY)), ["key"], "t", get_latest_per_key
    )
    files_before = list_parquet_files(table.folder.path)
    merge_by_date(table, events(("moves", 2 * DAY)), ["key"], "t", get_latest_per_key)
    files_after = list_parquet_files(table.folder.path)
    assert sorted(
        (file.parts[-3][-2:], file in files_before) for file in files_after
    ) == [("03", True), ("04", False)]
    assert read_verified_keys(table) == ["moves", "stays"]


def test_merge_applies_exactly_once_after_crash_between_any_two_renames(
    events, warehouse
):
    def sum_counts(df):
        return df.groupBy("key", "t").sum("n").toDF("key", "t", "n")

    table = warehouse.table("t")
    updates_df = events(("a", 0), ("b", DAY)).selectExpr("*", "1L AS n")
    merge_by_date(table, updates_df, ["key", "t"], "t", sum_counts, Load())
    for rename_count in count():
        try:
            with crash_after_renames(rename_count):
                merge_by_date(
                    table,
                    updates_df,
                    ["key", "t"],
                    "t",
                    sum_counts,
                    Load("in", rename_count),
                )
            break
        except Stop:
            assert [row.n for row in table.read().collect()] in (
                [rename_count + 1] * 2,
                [rename_count + 2] * 2,
            )
            merge_by_date(
                table,
                updates_df,
                ["key", "t"],
                "t",
                sum_counts,
                Load("in", rename_count),
            )
    assert (
        rename_count >= 5
        and [row.n for row in table.read().collect()] == [rename_count + 2] * 2
    )
    assert read_verified_keys(table) == ["a", "b"]


def test_rewrite_preserves_concurrent_append(events, warehouse):
    table = warehouse.table("t")
    original_writer = Table._writer

    def inject_concurrent_append(self, rows, shares, layout):
        if not next(iter(shares)).startswith(Load.kind):
            table.append(events(("meanwhile", 0)), layout=TIME_LAYOUT)
        return original_writer(self, rows, shares, layout)

    table.append(events(("a", 0)), layout=TIME_LAYOUT)
    with patch.object(Table, "_writer", inject_concurrent_append):
        maintain(table)
        with pytest.raises(ConcurrentModificationError):
            table.replace(table.partitions(), table.read())
    assert read_verified_keys(table) == ["a", "meanwhile", "meanwhile"]


def test_maintenance_compacts_deduplicates_and_expires(events, warehouse):
    table = warehouse.table("t")
    for _ in range(2):
        table.append(
            events(("old", -DAY), ("a", 0), ("a", 1), (None, 0)), layout=TIME_LAYOUT
        )
    original_files = {file.parts[-3:] for file in list_parquet_files(warehouse.path)}
    with crash_after_renames(2), pytest.raises(Stop):
        maintain(table)
    assert (table.read().count(), len(list_parquet_files(table.folder.path))) == (8, 2)

    maintain(table, date(2024, 3, 2), drop_repeats=True)
    retained_files = list_parquet_files(table.folder.path)
    assert (table.read().count(), len(retained_files)) == (3, 1)
    assert original_files <= {
        file.parts[-3:] for file in list_parquet_files(f"{warehouse.path}/{REPLACED}")
    }
    maintain(table, date(2024, 3, 2), drop_repeats=True)
    assert list_parquet_files(table.folder.path) == retained_files
    maintain(table, date(2024, 3, 3))
    assert read_verified_keys(table) == []


def test_table_without_primary_time_supports_compaction_but_not_expiration(
    events, warehouse
):
    table, files = warehouse.table("t"), []
    for _ in range(2):
        for _ in range(2):
            table.append(
                events(("a", 0), ("b", DAY)), layout=Layout(partition_by=["key"])
            )
        maintain(table)
        files.append(list_parquet_files(table.folder.path))
    assert (
        list(map(len, files)) == [2, 4]
        and files[0] < files[1]
        and read_verified_keys(table) == sorted("ab" * 4)
    )
    with pytest.raises(ValueError, match="primary time"):
        maintain(table, date(2024, 3, 3))
    maintain(table, drop_repeats=True)
    assert read_verified_keys(table) == ["a", "b"]


def test_materialize_writes_to_checkpoint_dir(spark, setting, tmp_path):
    setting("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    setting(CHECKPOINT_DIR_KEY, str(tmp_path))
    assert all(
        str(tmp_path) in file for file in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context))
