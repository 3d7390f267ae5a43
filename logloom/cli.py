"""The command line: list and run jobs, ingest once or continuously, run reports, maintain and publish tables."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections import defaultdict
from collections.abc import Sequence
from datetime import date, datetime
from pathlib import Path
from typing import Any

from pyspark.sql.streaming import StreamingQuery

from logloom.feeds import FEEDS, FEEDS_BY_SOURCE
from logloom.feeds.declaration import Feed
from logloom.jobs import Job, discover_jobs
from logloom.operators.period import Period
from logloom.plans.ingest.loading import load_new_files, daily_table_stats
from logloom.plans.logs import Logs
from logloom.plans.overview.scheduled import (
    DEFAULT_REPORTS,
    REPORTS,
    run_reports,
    store_dictionaries,
)
from logloom.plans.waf.dashboard import View
from logloom.session import build_session
from logloom.sources.files import FILES_PER_BATCH
from logloom.storage.catalog import DEFAULT_DATABASE, publish_tables
from logloom.storage.merge import maintain
from logloom.storage.tables import Warehouse
from logloom.streaming.bucket import start_bucket_ingest
from logloom.streaming.derived import DERIVED_TABLE_SPECS, start_derived_stream
from logloom.streaming.folders import start_folder_ingest
from logloom.streaming.ingest import start_landing_ingest

# How the value of --set is read, by the annotation of the job's parameter. Any other is JSON.
_ARGUMENT_PARSERS = {
    "str": str,
    "int": int,
    "date": date.fromisoformat,
    "datetime": datetime.fromisoformat,
}


class UsageError(ValueError):
    """The options do not fit the chosen job."""


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("logloom").setLevel(logging.INFO)
    try:
        options.command(options)
    except UsageError as error:
        parser.error(str(error))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="logloom", description="Log normalization and analytics on Spark."
    )
    commands = parser.add_subparsers(required=True)

    def command(function) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            function.__name__.strip("_"),
            help=function.__doc__,
            description=function.__doc__,
        )
        sub.set_defaults(command=function)
        return sub

    repeated = {
        "action": "append",
        "default": [],
        "type": _pair,
        "metavar": "NAME=VALUE",
    }
    command(_list)
    run, ingest, stream, derive, files, bucket = map(
        command, (_run, _ingest, _stream, _derive, _files, _bucket)
    )
    report, upkeep, publish = map(command, (_report, _maintain, _publish))
    for sub in (run, ingest, stream, derive):
        sub.add_argument("--input", required=True, help="the landing folder")
    for sub in (run, ingest, stream, derive, files, bucket, report, upkeep, publish):
        sub.add_argument(
            "--warehouse", required=sub is not run, help="the folder of stored tables"
        )
    for sub in (ingest, stream):
        sub.add_argument(
            "--feeds",
            nargs="*",
            choices=FEEDS,
            default=list(FEEDS),
            metavar="FEED",
            help="default: all",
        )
    for sub in (ingest, stream, bucket):
        sub.add_argument(
            "--declare",
            help="a landing table, and the JSON file of a further feed in it",
            **repeated,
        )
    for sub in (stream, derive):
        sub.add_argument(
            "--bytes-per-batch",
            type=int,
            help="the most that one micro-batch takes of a landing table",
        )
    for sub in (stream, derive, files, bucket):
        sub.add_argument(
            "--interval",
            help="such as '1 minute'; without it, stop when everything is read",
        )
    for sub in (files, bucket):
        sub.add_argument("folder", help="the folder that receives log files")
        sub.add_argument(
            "--files-per-batch",
            type=int,
            default=FILES_PER_BATCH,
            help="default: %(default)s",
        )
    for sub in (run, report):
        sub.add_argument(
            "--start",
            type=datetime.fromisoformat,
            help="a time range's start; UTC unless it has a zone",
        )
        sub.add_argument(
            "--end",
            type=datetime.fromisoformat,
            help="a time range's end, which belongs to it",
        )

    run.add_argument(
        "job",
        choices=discover_jobs(),
        metavar="JOB",
        help="a name from the list command",
    )
    run.add_argument(
        "--save",
        help="a new folder for the result as Parquet; without it, its first rows are shown",
    )
    run.add_argument(
        "--select", help="a value for one of the dashboard's selections", **repeated
    )
    run.add_argument(
        "--set",
        help="any other parameter of the job; @FILE reads the value from a file",
        **repeated,
    )

    derive.add_argument(
        "tables",
        nargs="+",
        choices=DERIVED_TABLE_SPECS,
        metavar="TABLE",
        help="any of: %(choices)s",
    )

    files.add_argument(
        "--feed",
        required=True,
        help="the name of a built-in feed, or the JSON file of a declared one",
    )

    bucket.add_argument(
        "--routes",
        dest="input",
        required=True,
        help="the landing folder that holds feed_routes",
    )
    bucket.set_defaults(feeds=list(FEEDS))

    report.add_argument(
        "--reports",
        nargs="+",
        choices=REPORTS,
        default=list(DEFAULT_REPORTS),
        metavar="REPORT",
    )
    report.add_argument(
        "--dictionaries",
        help="a landing folder whose dictionaries are copied to the warehouse first",
    )

    upkeep.add_argument("table")
    upkeep.add_argument(
        "--keep-from",
        type=date.fromisoformat,
        default=date.min,
        help="expire earlier dates",
    )
    upkeep.add_argument(
        "--drop-repeats",
        action="store_true",
        help="reduce rows equal in every column to one",
    )

    publish.add_argument(
        "--database",
        default=DEFAULT_DATABASE,
        help="for tables without one; default: %(default)s",
    )
    publish.add_argument(
        "--sql", help="a query on the published tables, whose first rows are shown"
    )
    return parser


def _pair(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    return name, value


def _parse_job_arguments(job: Job, options: argparse.Namespace) -> dict[str, Any]:
    parameters = inspect.signature(job).parameters
    selections = defaultdict(list)
    for name, value in options.select:
        selections[name].append(value)
    scope = {"start": options.start, "end": options.end, "selections": selections}
    given = {name: value for name, value in scope.items() if value}
    try:
        if given and "view" in parameters:
            given = {"view": View(**given)}
        elif given and not selections and "period" in parameters:
            given = {"period": Period(**given)}
        for name, value in options.set:
            read = (
                _ARGUMENT_PARSERS.get(parameters[name].annotation, json.loads)
                if name in parameters
                else str
            )
            given[name] = read(
                Path(value[1:]).read_text() if value.startswith("@") else value
            )
    except (ValueError, OSError) as error:
        raise UsageError(error) from error
    if options.warehouse:
        given["output_dir"] = options.warehouse
    if unknown := set(given) - set(parameters):
        raise UsageError(
            f"{options.job} takes {list(parameters)[2:]}, not {sorted(unknown)}"
        )
    return given


def _list(_: argparse.Namespace) -> None:
    """List the jobs."""
    for name, job in discover_jobs().items():
        print(f"{name:36}{inspect.getdoc(job).splitlines()[0]}")


def _run(options: argparse.Namespace) -> None:
    """Run one job on a landing folder."""
    job = discover_jobs()[options.job]
    arguments = _parse_job_arguments(job, options)
    result = job(build_session(), options.input, **arguments)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(truncate=40)


def _load_feed_declaration(file: str) -> Feed:
    try:
        return Feed.from_dict(json.loads(Path(file).read_text()))
    except (ValueError, OSError) as error:
        raise UsageError(error) from error


def _resolve_logs_and_feeds(options: argparse.Namespace) -> tuple[Logs, list[Feed]]:
    """The landing folder, and the chosen built-in feeds followed by the declared ones."""
    logs = Logs(build_session(), options.input)
    feeds = [FEEDS[name] for name in options.feeds]
    for source, file in options.declare:
        if source not in FEEDS_BY_SOURCE:
            raise UsageError(
                f"feeds arrive in {list(FEEDS_BY_SOURCE)}, not in {source!r}"
            )
        feeds.append(_load_feed_declaration(file))
        logs = logs.with_feed(feeds[-1], source)
    if not feeds:
        raise UsageError("there is no feed to load")
    return logs, feeds


def _ingest(options: argparse.Namespace) -> None:
    """Load the files of a landing folder that are new into typed tables."""
    logs, feeds = _resolve_logs_and_feeds(options)
    warehouse = Warehouse(logs.spark, options.warehouse)
    load_new_files(logs, warehouse, feeds, check=True)
    daily_table_stats(warehouse, feeds).orderBy(
        "event_date", "feed", ascending=[False, True]
    ).show(100, truncate=False)


def _stream(options: argparse.Namespace) -> None:
    """Load the files that keep arriving in a landing folder."""
    logs, feeds = _resolve_logs_and_feeds(options)
    warehouse = Warehouse(logs.spark, options.warehouse)
    queries = [
        start_landing_ingest(
            logs, warehouse, chosen, options.interval, options.bytes_per_batch
        )
        for source in FEEDS_BY_SOURCE
        if (
            chosen := [
                feed for feed in feeds if logs.source_of_feed[feed.name] == source
            ]
        )
    ]
    _await_all(queries)


def _derive(options: argparse.Namespace) -> None:
    """Keep summaries, de-duplicated and joined tables current from the files that arrive in a landing folder."""
    logs = Logs(build_session(), options.input)
    warehouse = Warehouse(logs.spark, options.warehouse)
    names = dict.fromkeys(options.tables)
    if missing := {
        source
        for name in names
        for source in DERIVED_TABLE_SPECS[name].sources
        if not logs.has(source)
    }:
        raise UsageError(f"{logs.folder} lacks the landing tables {sorted(missing)}")
    _await_all(
        [
            start_derived_stream(
                name, logs, warehouse, options.interval, options.bytes_per_batch
            )
            for name in names
        ]
    )


def _await_all(queries: Sequence[StreamingQuery]) -> None:
    """Waiting on each in turn raises any query's failure within seconds."""
    while queries := [query for query in queries if not query.awaitTermination(1)]:
        pass


def _files(options: argparse.Namespace) -> None:
    """Load the new JSON or delimited log files of a folder, once or continuously."""
    feed = FEEDS.get(options.feed) or _load_feed_declaration(options.feed)
    warehouse = Warehouse(build_session(), options.warehouse)
    start_folder_ingest(
        options.folder, feed, warehouse, options.interval, options.files_per_batch
    ).awaitTermination()


def _bucket(options: argparse.Namespace) -> None:
    """Follow a bucket of raw lines, envelopes and posted batches into the tables of all feeds."""
    logs, feeds = _resolve_logs_and_feeds(options)
    warehouse = Warehouse(logs.spark, options.warehouse)
    declared = feeds[len(FEEDS) :]
    query = start_bucket_ingest(
        options.folder,
        logs,
        warehouse,
        declared,
        options.interval,
        options.files_per_batch,
    )
    query.awaitTermination()


def _report(options: argparse.Namespace) -> None:
    """Answer reports for a time range from the stored tables, and store them beside those."""
    warehouse = Warehouse(build_session(), options.warehouse)
    if options.dictionaries:
        store_dictionaries(Logs(warehouse.spark, options.dictionaries), warehouse)
    for name, rows in run_reports(
        warehouse, Period(options.start, options.end), options.reports
    ).items():
        print(f"{name:36}{rows.count()} rows")


def _maintain(options: argparse.Namespace) -> None:
    """Compact and expire a table. What it no longer holds moves to the warehouse's folder _replaced."""
    table = Warehouse(build_session(), options.warehouse).table(options.table)
    maintain(table, options.keep_from, drop_repeats=options.drop_repeats)


def _publish(options: argparse.Namespace) -> None:
    """Make a warehouse's tables known to the catalog by name."""
    spark = build_session()
    print(*publish_tables(spark, options.warehouse, options.database), sep="\n")
    if options.sql:
        spark.sql(options.sql).show(100, truncate=40)
