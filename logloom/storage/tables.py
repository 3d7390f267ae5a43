"""Tables stored as plain partitioned Parquet: ``<table>/event_date=<day>/load_id=<load>/part-*.parquet``.

A table's folder contains only its current rows, so any Parquet reader can use it. Each load is written to its own
partition and committed with dynamic partition overwrite. Compaction and merges rewrite those partitions, so each
load also writes a commit marker to ``_loads``, which keeps retries idempotent.

Data is never deleted. Replaced and expired folders are archived in ``_replaced``, next to the table.
"""

from __future__ import annotations

import hashlib
import json
import re
import threading
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from logloom.functions.sql import identifier, literal, literals
from logloom.functions.times import utc_date
from logloom.operators.period import EVENT_DATE, Period
from logloom.session import run_concurrently
from logloom.storage.folders import Folder, create_scratch_folder
from logloom.storage.schemas import (
    BLOOM_FILTER,
    PARTITION,
    PRIMARY_TIME,
    SCHEMA_FILE,
    columns_with_role,
    read_stored_schema,
    evolve_schema,
    with_column_roles,
)

LOAD_ID = "load_id"
REPLACED = "_replaced"

_FINISHED = "_loads"
_UNFINISHED = "_unfinished"
_SWAP = "_swap.json"
_TABLE_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]*")
_PARTITION_SWAP_LOCK = threading.RLock()

Action = Callable[[], None]


@dataclass(frozen=True)
class Load:
    """Idempotency key for a batch of input, which a table commits only once. The default name is unique."""

    name: str = field(default_factory=lambda: uuid.uuid4().hex)
    number: int = 0
    kind: str = "input"

    @property
    def id(self) -> str:
        """The ``LOAD_ID`` value for this load's rows."""
        return f"{self.kind}-{self.number}-{hashlib.sha256(self.name.encode()).hexdigest()[:24]}"

    def part(self, name: str) -> Load:
        """Return a named sub-load that is committed independently."""
        return Load(f"{self.name}/{name}", self.number)


@dataclass(frozen=True)
class Layout:
    """A table's partitioning, sort order and Bloom filters.

    Attributes:
        time_column: The primary time column. The table is partitioned by its UTC date, and each file is sorted by it.
        partition_by: Additional partition columns, nested under the date.
        indexed: Columns that get Parquet Bloom filters, so that point lookups skip most row groups.
    """

    time_column: str | None = None
    partition_by: Sequence[str] = ()
    indexed: Sequence[str] = ()


class ConcurrentModificationError(RuntimeError):
    """Raised when another job modifies the partitions being rewritten. Retry the rewrite."""


def safe_partition_value(expr: str) -> str:
    """Return SQL for a filesystem-safe partition value. Long or unsafe values are sanitized and get a hash suffix."""
    hashed = f"concat(left(regexp_replace({expr}, '[^A-Za-z0-9_.-]', '_'), 64), '~', left(sha2({expr}, 256), 32))"
    return rf"if({expr} RLIKE '^[A-Za-z0-9_.-]{{1,96}}\\z', {expr}, {hashed})"


class Table:
    """A partitioned Parquet table. Jobs may append concurrently, but only one at a time may replace rows."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)

    def exists(self) -> bool:
        """Return whether the table has ever been written to, even with zero rows."""
        return self.folder.has(SCHEMA_FILE)

    def layout(self) -> Layout:
        """Return the layout recorded in the table's column metadata."""
        schema = read_stored_schema(self.folder)
        time_column = next(iter(columns_with_role(schema, PRIMARY_TIME)), None)
        partition_by = columns_with_role(schema, PARTITION)[
            1 if time_column else 0 : -1
        ]
        return Layout(
            time_column, partition_by, columns_with_role(schema, BLOOM_FILTER)
        )

    def has(self, load: Load | None) -> bool:
        """Return whether the load is fully committed to the table."""
        self._finish_swap()
        return load is not None and self.folder.has(f"{_FINISHED}/{load.id}")

    def input_loads(self) -> list[str]:
        """Return the IDs of all committed input loads."""
        return [
            name
            for name in self.folder.names(_FINISHED)
            if name.startswith(f"{Load.kind}-")
        ]

    def read(
        self, partitions: Iterable[str] | None = None, *, finished_only: bool = False
    ) -> DataFrame:
        """Read the whole table or the given ``partitions`` (e.g. ``event_date=2024-03-01``), skipping missing ones.

        Like any Parquet reader, this sees dates written by running or interrupted loads, unless ``finished_only`` is set.
        """
        self._finish_swap()
        if not (schema := read_stored_schema(self.folder)).names:
            raise FileNotFoundError(f"no table at {self.folder.path}")
        names = [""] if partitions is None else filter(self.folder.has, partitions)
        paths = [f"{self.folder.path}/{name}" for name in names]
        reader = self.spark.read.schema(schema)
        rows = (
            reader.option("basePath", self.folder.path) if paths else reader
        ).parquet(*paths)
        if finished_only and (uncommitted_ids := self.folder.names(_UNFINISHED)):
            rows = rows.filter(f"{LOAD_ID} NOT IN ({literals(uncommitted_ids)})")
        return rows.drop(LOAD_ID)

    def read_between(self, start: datetime, end: datetime) -> DataFrame:
        """Read rows whose primary time is between ``start`` and ``end`` inclusive, with date partition pruning."""
        rows = self.read()
        if not (time_columns := columns_with_role(rows.schema, PRIMARY_TIME)):
            raise ValueError(f"the table at {self.folder.path} has no primary time")
        return Period(start, end).in_range(rows, *time_columns)

    def partitions(self) -> list[str]:
        """Return the names of the top-level partitions."""
        self._finish_swap()
        return [name for name in self.folder.names() if "=" in name]

    def load_folders(self, partitions: Iterable[str] = ("",)) -> list[str]:
        """List the folders of committed loads in the given partitions (all partitions by default)."""

        def find_load_folders(path: str) -> list[str]:
            if f"{LOAD_ID}=" in path:
                return [path]
            children = (
                f"{path}/{name}".lstrip("/")
                for name in self.folder.names(path)
                if "=" in name
            )
            return [folder for child in children for folder in find_load_folders(child)]

        self._finish_swap()
        folders = [
            folder
            for partition in filter(self.folder.has, partitions)
            for folder in find_load_folders(partition)
        ]
        uncommitted_ids = set(self.folder.names(_UNFINISHED))
        return [
            folder
            for folder in folders
            if folder.rpartition("=")[2] not in uncommitted_ids
        ]

    def append(
        self,
        rows: DataFrame,
        load: Load | None = None,
        layout: Layout = Layout(),
        beside: Action | None = None,
    ) -> None:
        """Append rows unless ``load`` is already committed. New columns are allowed, but type changes are not.

        ``beside`` is an optional write to run concurrently. The load is committed only if both writes succeed.
        """
        self.append_shares(rows, {load or Load(): "true"}, layout, beside)

    def append_shares(
        self,
        rows: DataFrame,
        load_conditions: Mapping[Load, str],
        layout: Layout,
        beside: Action | None = None,
    ) -> None:
        """``append`` several loads in a single write, assigning rows to each load by its SQL condition."""
        load_conditions = {
            load.id: condition
            for load, condition in load_conditions.items()
            if not self.has(load)
        }
        if not load_conditions:
            return
        writer = (
            self._writer(rows, load_conditions, layout)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
        )
        if interrupted_ids := load_conditions.keys() & self.folder.names(_UNFINISHED):
            self._withdraw(interrupted_ids)
        for load_id in load_conditions.keys() - interrupted_ids:
            self.folder.write(f"{_UNFINISHED}/{load_id}", b"")
        run_concurrently(
            self.spark,
            filter(None, [partial(writer.parquet, self.folder.path), beside]),
        )
        for load_id in load_conditions:
            self._mark_finished(f"{_UNFINISHED}/{load_id}", load_id)

    def replace(
        self,
        partitions: Sequence[str],
        rows: DataFrame,
        load: Load | None = None,
        layout: Layout | None = None,
    ) -> None:
        """Replace existing ``partitions`` or load folders with ``rows``, which may be read from them.

        Spark's built-in overwrite would lose a partition if interrupted between the delete and the rename. The rows
        are therefore staged outside the table first, and a marker lets the next caller complete an interrupted swap.
        """
        load = load or Load(kind="rewrite")
        staging_path = self._new_aside()
        original_folders = self.load_folders(partitions)
        self._writer(rows, {load.id: "true"}, layout or self.layout()).parquet(
            f"{staging_path}/new"
        )
        with _PARTITION_SWAP_LOCK:
            if self.load_folders(partitions) != original_folders:
                raise ConcurrentModificationError(
                    f"{self.folder.path} changed while some of it was rewritten"
                )
            self.folder.write(
                _SWAP,
                json.dumps(
                    {"aside": staging_path, "old": partitions, "load": load.id}
                ).encode(),
            )
            self._finish_swap()

    def overwrite(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Overwrite the whole table with ``rows``. Only for tables without a primary time column."""
        self.replace(
            self.load_folders(), rows, layout=Layout(partition_by=partition_by)
        )

    def _writer(
        self, rows: DataFrame, load_conditions: Mapping[str, str], layout: Layout
    ) -> DataFrameWriter:
        """Evolve the stored schema and return a partitioned writer for ``rows``.

        Rebalancing coalesces small partitions and splits large ones, so the file count scales with data volume.
        """
        if LOAD_ID in map(str.lower, rows.columns):
            raise ValueError(
                f"a table cannot have a column {LOAD_ID!r}; its folders are named so"
            )
        time_column = layout.time_column
        partition_exprs = (
            {EVENT_DATE: utc_date(identifier(time_column))} if time_column else {}
        )
        partition_exprs |= {name: identifier(name) for name in layout.partition_by}
        column_exprs = {
            name: identifier(name)
            for name in rows.columns
            if name not in partition_exprs
        } | partition_exprs
        rows = rows.filter(
            " OR ".join(f"({condition})" for condition in load_conditions.values())
        )
        rows = rows.selectExpr(
            *(f"{sql} AS {identifier(name)}" for name, sql in column_exprs.items())
        )
        # Keep the load ID non-constant: Catalyst drops constant sort keys, and the writer would then re-sort
        # without the time column.
        cases = " ".join(
            f"WHEN {condition} THEN {literal(load_id)}"
            for load_id, condition in load_conditions.items()
        )
        rows = rows.hint("rebalance", *partition_exprs).selectExpr(
            "*", f"explode(array(CASE {cases} END)) AS {LOAD_ID}"
        )
        if time_column:
            rows = rows.withMetadata(time_column, {PRIMARY_TIME: True})
            rows = rows.sortWithinPartitions(
                *map(identifier, [*partition_exprs, LOAD_ID, time_column])
            )
        roles = {
            PRIMARY_TIME: [time_column],
            PARTITION: [*partition_exprs, LOAD_ID],
            BLOOM_FILTER: layout.indexed,
        }
        schema = evolve_schema(self.folder, with_column_roles(rows.schema, roles))
        bloom_options = {
            f"parquet.bloom.filter.enabled#{name}": True
            for name in columns_with_role(schema, BLOOM_FILTER)
        }
        writer = rows.write.options(**bloom_options).option(
            "parquet.bloom.filter.adaptive.enabled", True
        )
        return writer.partitionBy(*partition_exprs, LOAD_ID)

    def _new_aside(self) -> str:
        parent, _, name = self.folder.uri().rpartition("/")
        return f"{parent}/{REPLACED}/{name}/{uuid.uuid4().hex}"

    def _withdraw(self, load_ids: Iterable[str]) -> None:
        """Archive the partial output of interrupted loads, since a retry might not overwrite the same dates."""
        archive_path = self._new_aside()
        partition_glob = "*/" * (
            len(columns_with_role(read_stored_schema(self.folder), PARTITION)) - 1
        )
        for name in self.folder.matches(
            f"{partition_glob}{LOAD_ID}={{{','.join(load_ids)}}}"
        ):
            self.folder.move(name, f"{archive_path}/old/{name}")

    def _finish_swap(self) -> None:
        """Complete any pending folder moves from a ``replace``, one date partition at a time."""
        with _PARTITION_SWAP_LOCK:
            if not self.folder.has(_SWAP):
                return
            swap = json.loads(self.folder.read_text(_SWAP))
            archive = Folder(self.spark, f"{swap['aside']}/old")
            staged_table = Table(self.spark, f"{swap['aside']}/new")
            moves = [
                (name, self.folder, archive)
                for name in swap["old"]
                if not archive.has(name)
            ]
            moves += [
                (name, staged_table.folder, self.folder)
                for name in staged_table.load_folders()
            ]
            for name, source, target in sorted(
                moves, key=lambda move: move[0].partition("/")[0]
            ):
                source.move(name, f"{target.path}/{name}")
            self._mark_finished(_SWAP, swap["load"])

    def _mark_finished(self, marker: str, load_id: str) -> None:
        self.folder.move(marker, f"{self.folder.path}/{_FINISHED}/{load_id}")


class Warehouse:
    """A folder of named tables. Uses a scratch folder if no path is given."""

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self.spark = spark
        self.path = str(path or create_scratch_folder(spark)).rstrip("/")

    @classmethod
    def new(cls, spark: SparkSession, path: str | None = None) -> Warehouse:
        """Create a warehouse and require it to be empty, for jobs that would append duplicate rows on a rerun."""
        warehouse = cls(spark, path)
        if Folder(spark, warehouse.path).names():
            raise FileExistsError(f"{warehouse.path} is not empty")
        return warehouse

    def table(self, name: str) -> Table:
        """Return the named table (e.g. ``waf`` or ``logs.waf``), whether or not it exists yet."""
        if not _TABLE_NAME_PATTERN.fullmatch(name):
            raise ValueError(f"{name!r} is not a table name")
        return Table(self.spark, f"{self.path}/{name}")

    def table_names(self) -> list[str]:
        """Return the names of all existing tables."""
        names = filter(
            _TABLE_NAME_PATTERN.fullmatch, Folder(self.spark, self.path).names()
        )
        return [name for name in names if self.table(name).exists()]
