"""Read typed logs from a folder containing either raw input or the warehouse tables built from it."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from copy import copy
from dataclasses import replace
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from logloom.feeds import SOURCE_BY_FEED
from logloom.feeds.declaration import Feed
from logloom.feeds.normalize import normalize, normalize_feeds
from logloom.feeds.waf import WAF
from logloom.functions.sql import identifier, literal, literals
from logloom.operators.frames import MetricsCollector
from logloom.operators.period import ALL_TIME, Period
from logloom.sources.envelopes import delivery_records
from logloom.sources.files import LogFolder
from logloom.sources.http import posted_records, override_routes, route
from logloom.sources.landing import LandingReader
from logloom.sources.records import FILE_PATH, Records, line_records
from logloom.storage.folders import Folder, materialize, materialize_with_count
from logloom.storage.quarantine import quarantine_files
from logloom.storage.tables import EVENT_DATE, Load, Warehouse
from logloom.storage.taken import FileGroups

# Maps each landing table that reports use for lookups to its copy in the warehouse.
DICTIONARY_TABLES = {
    name: f"dictionaries.{name}" for name in ("locations", "asn_ranges", "city_ranges")
}


class MissingRawInputError(FileNotFoundError):
    """Raised when a job is given stored tables but needs columns that exist only in the raw input."""


class Logs(LandingReader):
    """Reads each feed by parsing its landing table or, if there is none, from its stored table.

    The same job can therefore run on newly landed data, or on a warehouse without parsing.
    Typed rows are filtered to ``period``.
    """

    def __init__(
        self, spark: SparkSession, folder: str, period: Period = ALL_TIME
    ) -> None:
        super().__init__(spark, folder)
        self.period = period
        self.source_of_feed = SOURCE_BY_FEED
        self._declared_posted: tuple[Feed, ...] = ()

    @cached_property
    def load(self) -> Load:
        """The load identifier that tables record for this folder, based on its canonical URI."""
        return Load(Folder(self.spark, self.folder).uri())

    def with_feed(self, feed: Feed, source: str = "deliveries") -> Self:
        """Return a copy of this reader with a declared feed registered on the landing table ``source``."""
        reader = copy(self)
        reader.source_of_feed = {**self.source_of_feed, feed.name: source}
        if source == "http_batches":
            reader._declared_posted = (*self._declared_posted, feed)
        return reader

    def arrivals(
        self, warehouse: Warehouse, name: str, consumer: str
    ) -> Iterator[Self]:
        """Yield a reader for each file group of a landing table that ``consumer`` has not loaded yet.

        Each reader limits that table to the group's files and has its own ``load``. If the landing table is
        absent, as in a warehouse, this reader is yielded once, unchanged.
        """
        if not self.has(name):
            yield self
            return
        for group_id, files in self._groups(warehouse, name).work_through(
            self.files(name), consumer
        ):
            reader = self.with_files(name, files)
            reader.load = Load(self.load.name, group_id)
            yield reader

    def loaded_so_far(self, warehouse: Warehouse, name: str, num_loads: int) -> Self:
        """Return a reader that limits a landing table to the files of its first ``num_loads`` file groups."""
        return self.with_files(
            name, self._groups(warehouse, name).paths(range(num_loads))
        )

    def set_aside_unreadable(
        self, warehouse: Warehouse, name: str, consumer: str
    ) -> int:
        """Quarantine corrupt or missing files in the first unfinished group of ``consumer`` and return their count.

        These files are excluded from all later ``arrivals``, for every consumer.
        """
        groups = self._groups(warehouse, name)
        if not (first_unfinished := groups.unfinished(consumer)[:1]):
            return 0
        files = groups.files(first_unfinished)
        file_errors = (
            LogFolder(self.spark, self.folder)
            .inspect(files, parquet=True)
            .filter("problem IS NOT NULL")
        )
        unreadable, unreadable_count = materialize_with_count(
            files.join(file_errors, FILE_PATH)
        )
        if unreadable_count:
            load = Load(groups.folder, len(groups.unreadable.input_loads()))
            quarantine_files(warehouse, unreadable, name, load)
            groups.unreadable.append(unreadable, load)
        return unreadable_count

    def _groups(self, warehouse: Warehouse, name: str) -> FileGroups:
        return FileGroups(warehouse, f"{self.load.name}/{name}")

    def table(self, name: str) -> DataFrame:
        """Read a landing table. In a warehouse, ``waf_log`` and the lookup tables resolve to their stored versions."""
        if (
            name in DICTIONARY_TABLES
            and (stored := self._stored(DICTIONARY_TABLES[name], instead_of=name))
            is not None
        ):
            return stored
        return (
            self.searchable_waf_log().drop(*WAF.promoted)
            if name == "waf_log"
            else super().table(name)
        )

    def searchable_waf_log(self) -> DataFrame:
        """Read ``waf_log``. For a stored table, include the headers that were promoted to columns at write time."""
        stored = self._stored(WAF.name, instead_of="waf_log")
        if stored is None:
            return self.period.in_range(super().table("waf_log"))
        promoted = (name for name in WAF.promoted if name in stored.columns)
        return self.period.in_range(stored.select(*WAF.stored, *promoted, EVENT_DATE))

    def _stored(self, name: str, instead_of: str) -> DataFrame | None:
        if self.has(instead_of):
            return None
        table = Warehouse(self.spark, self.folder).table(name)
        return table.read() if table.exists() else None

    def records(
        self,
        feed_name: str,
        metrics: MetricsCollector | None = None,
        *,
        with_unrouted: bool = False,
    ) -> Records:
        """Return the raw records routed to a feed. Unknown feeds are read from ``deliveries``.

        ``with_unrouted`` includes records from the same landing table that match no known feed.
        """
        if feed_name not in self.source_of_feed:
            return delivery_records(
                self.table("deliveries").filter(f"feed = {literal(feed_name)}"), metrics
            )
        source = self.source_of_feed[feed_name]
        raw = self._routed(source)
        if "feed" in raw.columns:
            feed_filter = f"feed = {literal(feed_name)}"
            raw = raw.filter(
                f"{feed_filter} OR NOT {self.has_known_feed(source)}"
                if with_unrouted
                else feed_filter
            )
        return self._cut(raw, source, metrics, with_unrouted)

    def mixed_records(self, source: str) -> Records:
        """Return the raw records of a landing table for all feeds, including unrouted records."""
        return self._cut(self._routed(source), source, None, with_unrouted=True)

    def has_known_feed(self, source: str) -> str:
        """Return a SQL predicate that is true if a row's ``feed`` is registered on the landing table ``source``."""
        feed_names = (
            name
            for name, feed_source in self.source_of_feed.items()
            if feed_source == source
        )
        return f"(feed IS NOT NULL AND feed IN ({literals(feed_names)}))"

    def _routed(self, source: str) -> DataFrame:
        raw = self.table(source)
        if source != "http_batches":
            return raw
        routes = self.table("feed_routes")
        for feed in self._declared_posted:
            routes = override_routes(routes, feed.name, feed.takes_over, feed.routes)
        return route(raw, routes)

    def _cut(
        self,
        raw: DataFrame,
        source: str,
        metrics: MetricsCollector | None,
        with_unrouted: bool,
    ) -> Records:
        if source == "cdn_records":
            return line_records(raw, metrics)
        split_records = delivery_records if source == "deliveries" else posted_records
        return replace(
            split_records(raw, metrics, self.has_known_feed(source)),
            has_unrouted=with_unrouted,
        )

    def rows(self, feed: Feed, *columns: str, also: Sequence[str] = ()) -> DataFrame:
        """Return a feed's typed rows with their position, event time and at least ``columns`` (default: all).

        ``also`` names metadata columns to pass through from the raw records, such as ``received_at``.
        """
        source = self.source_of_feed.get(feed.name, "deliveries")
        df = self._stored(feed.name, instead_of=source)
        if df is None:
            records = self.records(feed.name)
            df = normalize(
                replace(records, kept=(*records.kept, *also)),
                feed.only(columns) if columns else feed,
            )
        elif missing := {*columns, *also} - set(df.columns):
            raise MissingRawInputError(
                f"the table {feed.name} does not store {sorted(missing)}; this job needs the raw {source}"
            )
        return self.period.in_range(df, feed.primary.name)

    def delivered_rows(self, *feeds: Feed) -> list[DataFrame]:
        """Return the ``rows`` of several feeds in one scan of ``deliveries``. Prune the feeds with ``only`` first."""
        if not self.has("deliveries"):
            return [self.rows(feed) for feed in feeds]
        records = delivery_records(
            self.table("deliveries").filter(
                f"feed IN ({literals(feed.name for feed in feeds)})"
            )
        )
        normalized = materialize(normalize_feeds(records, feeds, self.period), "feed")
        return [
            normalized.filter(f"feed = {literal(feed.name)}").selectExpr(
                *records.position, f"{identifier(feed.name)}.*"
            )
            for feed in feeds
        ]
