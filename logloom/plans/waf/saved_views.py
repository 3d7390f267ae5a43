"""Compute the WAF dashboard for a table of saved views in one batch.

Views are rows that are joined to the log, so one scan serves any number of them.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from logloom.feeds.waf import WAF
from logloom.functions.sql import literal, literals
from logloom.functions.times import epoch_day, time_bucket, utc_date
from logloom.operators.frames import evaluate_once, summarize, with_columns
from logloom.operators.lookup import lookup_join
from logloom.operators.ranking import top_k_per_group
from logloom.plans.logs import Logs
from logloom.plans.waf.dashboard import (
    ALL,
    MAX_LATEST_ROWS,
    PANEL_HEADERS,
    DROPDOWN_FIELDS,
    MAX_DROPDOWN_HOSTS,
    MAX_DROPDOWN_VALUES,
    FILTER_FIELDS,
    filter_field_expr,
)
from logloom.plans.waf.headers import promote_headers
from logloom.session import run_concurrently
from logloom.storage.folders import materialize
from logloom.storage.tables import EVENT_DATE, Warehouse

# The join key is the epoch day modulo this value, so even an all-time view explodes into
# a bounded number of rows.
_CYCLE_DAYS = 64
# Filter values are bucketed by hash, so each row is compared only with the values in one bucket.
_NUM_HASH_BUCKETS = 64


def join_views_by_time_range(log: DataFrame, views: DataFrame) -> DataFrame:
    """Join each view to the log rows in its time range, adding ``view_id``, ``host`` and ``selected``.

    ``selected`` is true if the row also matches the view's filters.
    """
    first_day = epoch_day("range_start")
    last_day = epoch_day("range_end")
    days = f"sequence({first_day}, least({last_day}, {first_day} + {_CYCLE_DAYS - 1}))"
    view_filters = views.filter("range_start <= range_end").selectExpr(
        "view_id",
        "range_start",
        "range_end",
        "interval_seconds",
        *(
            f"{_bucketed_filter_values(name)} AS _chosen_{name}"
            for name in FILTER_FIELDS
        ),
    )
    view_days = view_filters.selectExpr(
        "*", f"explode(transform({days}, day -> pmod(day, {_CYCLE_DAYS}))) AS _day"
    )
    # Look up and hash headers once per row here, rather than once per row and view in the join.
    field_exprs = ", ".join(
        f"{filter_field_expr(log, name)} AS {name}" for name in FILTER_FIELDS
    )
    bucket_exprs = ", ".join(
        f"{_hash_bucket(f'_tested.{name}')} AS {name}" for name in FILTER_FIELDS
    )
    rows = evaluate_once(
        _filter_to_view_bounds(log, views), "_tested", f"struct({field_exprs})"
    )
    rows = evaluate_once(rows, "_shelves", f"struct({bucket_exprs})")
    rows = evaluate_once(rows, "_day", f"pmod({epoch_day('timestamp')}, {_CYCLE_DAYS})")
    joined = lookup_join(
        rows,
        view_days,
        ["_day"],
        "inner",
        "timestamp >= range_start AND timestamp <= range_end",
    )
    matches_filters = " AND ".join(
        f"(_chosen_{name} IS NULL OR array_contains(get(_chosen_{name}, _shelves.{name}), _tested.{name}))"
        for name in FILTER_FIELDS
    )
    columns = (name for name in log.columns if name not in WAF.promoted)
    return joined.selectExpr(
        "view_id",
        "interval_seconds",
        *columns,
        "_tested.host",
        f"coalesce({matches_filters}, false) AS selected",
    )


def _hash_bucket(expr: str) -> str:
    return f"pmod(hash({expr}), {_NUM_HASH_BUCKETS})"


def _bucketed_filter_values(field_name: str) -> str:
    """Build an expression for a filter's values as one array per hash bucket, or null if the filter is disabled."""
    values = f"array_except({field_name}, array('', NULL))"
    buckets = f"transform(sequence(0, {_NUM_HASH_BUCKETS - 1}), shelf -> filter({values}, value -> {_hash_bucket('value')} = shelf))"
    return f"if(size({values}) > 0 AND NOT array_contains({values}, {literal(ALL)}), {buckets}, NULL)"


def _filter_to_view_bounds(log: DataFrame, views: DataFrame) -> DataFrame:
    """Filter the log to the overall time range of the views, using literal bounds to allow predicate pushdown."""
    (bounds,) = views.selectExpr(
        "unix_micros(min(range_start))", "unix_micros(max(range_end))"
    ).collect()
    start, end = (f"timestamp_micros(bigint({literal(bound)}))" for bound in bounds)
    if EVENT_DATE in log.columns:
        log = log.filter(f"{EVENT_DATE} BETWEEN {utc_date(start)} AND {utc_date(end)}")
    return log.filter(f"timestamp BETWEEN {start} AND {end}")


def view_counts(log: DataFrame, views: DataFrame) -> DataFrame:
    """Compute the request counts for every view's panels and dropdowns in a single scan.

    ``panel`` is ``actions_over_time``, ``by_country``, ``host`` or one of the ``DROPDOWN_FIELDS``.
    """
    entries = [
        f"if(selected, 'actions_over_time', NULL), {time_bucket('timestamp', 'interval_seconds')}, waf_action",
        "if(selected, 'by_country', NULL), NULL, client_country_iso_code",
        *(f"{literal(name)}, NULL, {name}" for name in ("host", *DROPDOWN_FIELDS)),
    ]
    stacked = join_views_by_time_range(log, views).selectExpr(
        "view_id",
        f"stack({len(entries)}, {', '.join(entries)}) AS (panel, bucket, label)",
    )
    return summarize(
        stacked.filter("panel IS NOT NULL"),
        ["view_id", "panel", "bucket", "label"],
        requests="count(*)",
    )


def panels(counts: DataFrame) -> DataFrame:
    """Build the four chart panels, two of which are rollups of ``actions_over_time``."""
    stacked = counts.filter("panel = 'actions_over_time'").selectExpr(
        "view_id",
        """stack(3, panel, bucket, label, 'requests_over_time', bucket, NULL, 'by_action', NULL, label)
           AS (panel, bucket, label)""",
        "requests",
    )
    totals = summarize(
        stacked, ["view_id", "panel", "bucket", "label"], requests="sum(requests)"
    )
    return totals.unionByName(counts.filter("panel = 'by_country'"))


def host_lists(counts: DataFrame) -> DataFrame:
    """Return each view's first ``MAX_DROPDOWN_HOSTS`` hosts, ranked by name."""
    hosts = counts.filter("panel = 'host'").selectExpr("view_id", "label AS host")
    return top_k_per_group(hosts, ["view_id"], "host NULLS LAST", MAX_DROPDOWN_HOSTS)


def picker_lists(counts: DataFrame) -> DataFrame:
    """Return each view's most frequent methods, actions and countries."""
    value_counts = counts.filter(
        f"panel IN ({literals(DROPDOWN_FIELDS)}) AND label IS NOT NULL"
    )
    value_counts = value_counts.selectExpr(
        "view_id", "panel AS field", "label AS value", "requests"
    )
    return top_k_per_group(
        value_counts, ["view_id", "field"], "requests DESC, value", MAX_DROPDOWN_VALUES
    )


def latest_per_view(log: DataFrame, views: DataFrame, counts: DataFrame) -> DataFrame:
    """Return each view's latest matching rows, ranked from 1.

    The counts give a lower bound on those rows' timestamps, so only that range of the wide log table is sorted.
    """
    buckets = summarize(
        counts.filter("panel = 'actions_over_time'"),
        ["view_id", "bucket"],
        requests="sum(requests)",
    )
    latest_buckets = with_columns(
        top_k_per_group(buckets, ["view_id"], "bucket DESC", MAX_LATEST_ROWS),
        newer="sum(requests) OVER (PARTITION BY view_id ORDER BY bucket DESC) - requests",
    )
    cutoffs = summarize(
        latest_buckets.filter(f"newer < {MAX_LATEST_ROWS}"),
        ["view_id"],
        tail="min(bucket)",
    )
    narrowed = materialize(
        with_columns(
            views.join(cutoffs, "view_id"), range_start="greatest(range_start, tail)"
        )
    )
    rows = (
        join_views_by_time_range(log, narrowed)
        .filter("selected")
        .drop("interval_seconds", "host", "selected")
    )
    latest = top_k_per_group(
        rows, ["view_id"], "timestamp DESC, request_id NULLS LAST", MAX_LATEST_ROWS
    )
    return promote_headers(latest, PANEL_HEADERS).drop("http_headers")


def refresh_views(log: DataFrame, views: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the stored panels, latest rows, hosts and dropdown values for all views, and return the panels."""
    counts = materialize(view_counts(log, views))
    table_builders = {
        "waf_dashboard.latest_rows": partial(latest_per_view, log, views),
        "waf_dashboard.panels": panels,
        "waf_dashboard.hosts": host_lists,
        "waf_dashboard.top_values": picker_lists,
    }

    def write_table(name: str) -> None:
        warehouse.table(name).overwrite(table_builders[name](counts))

    run_concurrently(
        warehouse.spark, [partial(write_table, name) for name in table_builders]
    )
    return warehouse.table("waf_dashboard.panels").read()


def waf_filter_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the WAF log rows that match each saved view."""
    logs = Logs(spark, data_dir)
    rows = join_views_by_time_range(
        logs.searchable_waf_log(), logs.table("dashboard_views")
    ).filter("selected")
    return rows.selectExpr(
        "view_id",
        "request_id",
        "timestamp",
        "client_ip",
        "request_method",
        "request_path",
        "waf_action",
        "host",
    )


def waf_dashboard_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh every WAF dashboard table for all saved views."""
    logs = Logs(spark, data_dir)
    return refresh_views(
        logs.searchable_waf_log(),
        logs.table("dashboard_views"),
        Warehouse(spark, output_dir),
    )
