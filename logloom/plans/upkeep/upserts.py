"""Incrementally update tables by upserting new loads."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from logloom.feeds.gateway import GATEWAY
from logloom.feeds.waf import WAF
from logloom.functions.sql import literal
from logloom.functions.times import DAY, HOUR, time_bucket, utc_date
from logloom.operators.dedupe import latest_per_key
from logloom.operators.frames import summarize, with_columns
from logloom.plans.gateway.geography import current_locations
from logloom.plans.logs import Logs, MissingRawInputError
from logloom.session import run_concurrently
from logloom.sources.http import POSITION_COLUMNS
from logloom.sources.replay import split_into_ranges
from logloom.storage.folders import materialize
from logloom.storage.hours import EVENT_HOUR
from logloom.storage.merge import KEY_BUCKET, merge_by_date, merge_by_key
from logloom.storage.tables import EVENT_DATE, Layout, Load, Table, Warehouse

LOCATION_BUCKETS = 8

REQUESTS_TABLE = "gateway_requests"
REQUEST_KEY = ("table_name", "requestId")
REQUEST_VALUE_COLUMNS = ("timestamp", "routePath", "statusCode", "durationMs")
SUMMARY_KEY = ("bucket", "waf_action", "client_country_iso_code")


def split_into_daily_loads(
    rows: DataFrame, parent_load: Load
) -> Iterator[tuple[Load, DataFrame]]:
    """Yield a load and its rows for each UTC date of ``received_at``, materializing the input to avoid recomputation."""
    staged_df = materialize(
        with_columns(rows, _received_on=utc_date("received_at")), "_received_on"
    )
    for (day,) in sorted(staged_df.selectExpr("_received_on").distinct().collect()):
        yield parent_load.part(str(day)), staged_df.filter(
            f"_received_on = {literal(day)}"
        ).drop("_received_on")


def merge_locations(table: Table, entries: DataFrame) -> None:
    """Upsert locations by postal code, keeping the highest ``entry_id`` regardless of load order."""
    merge_by_key(table, entries, ["postal_code"], current_locations, LOCATION_BUCKETS)


def _get_latest_versions(rows: DataFrame) -> DataFrame:
    return latest_per_key(
        rows, REQUEST_KEY, ["received_at", *POSITION_COLUMNS], versions="sum(versions)"
    )


def merge_requests(warehouse: Warehouse, requests: DataFrame, load: Load) -> None:
    """Upsert the latest version of each gateway request, appending rows without a request ID to a separate table."""
    df = requests.selectExpr(
        *REQUEST_KEY, *POSITION_COLUMNS, *REQUEST_VALUE_COLUMNS, "received_at"
    )
    updates = with_columns(df.filter("requestId IS NOT NULL"), versions="1L")
    target_table = warehouse.table(REQUESTS_TABLE)
    unidentified_table = warehouse.table(f"{REQUESTS_TABLE}.unidentified")
    run_concurrently(
        warehouse.spark,
        [
            lambda: merge_by_date(
                target_table,
                updates,
                REQUEST_KEY,
                "timestamp",
                _get_latest_versions,
                load,
                hourly=True,
            ),
            lambda: unidentified_table.append(
                df.filter("requestId IS NULL"), load, Layout("timestamp")
            ),
        ],
    )


def _merge_counts(counts: DataFrame) -> DataFrame:
    return summarize(
        counts, SUMMARY_KEY, requests="sum(requests)", last_seen="max(last_seen)"
    )


def hourly_counts(rows: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the WAF request count and latest timestamp per hour, action and country."""
    group_keys = [
        f"{time_bucket('timestamp', HOUR)} AS bucket",
        *SUMMARY_KEY[1:],
        *extra_keys,
    ]
    return summarize(rows, group_keys, requests="count(*)", last_seen="max(timestamp)")


def merge_hourly_summary(table: Table, counts: DataFrame, load: Load) -> None:
    """Add ``hourly_counts`` output to the stored hourly totals, with no cutoff for late-arriving data."""
    merge_by_date(table, counts, SUMMARY_KEY, "bucket", _merge_counts, load)


def upsert_location_dictionary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_loads: int = 2,
) -> DataFrame:
    """Upsert postal codes into the location lookup table, with later entries overwriting earlier ones."""
    table = Warehouse(spark, output_dir).table("locations")
    for entries in split_into_ranges(
        Logs(spark, data_dir).table("locations"), "entry_id", num_loads
    ):
        merge_locations(table, entries)
    return table.read().drop(KEY_BUCKET)


def upsert_gateway_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest version of each gateway request, merging one day of HTTP batches at a time."""
    warehouse = Warehouse(spark, output_dir)
    table = warehouse.table(REQUESTS_TABLE)
    for logs in Logs(spark, data_dir).arrivals(
        warehouse, "http_batches", REQUESTS_TABLE
    ):
        requests = logs.rows(GATEWAY, "requestId", *REQUEST_VALUE_COLUMNS)
        for load, daily_requests in split_into_daily_loads(requests, logs.load):
            merge_requests(warehouse, daily_requests, load)
        if not table.exists():
            merge_requests(warehouse, requests, logs.load)
    return table.read().drop("received_at", EVENT_HOUR, EVENT_DATE)


def upsert_waf_hourly_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Initialize an hourly summary from the stored WAF log, then merge in each day's new deliveries."""
    landing = Logs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    table = warehouse.table("waf_hourly")
    if not landing.has("deliveries"):
        raise MissingRawInputError(
            "the hourly summary needs the raw deliveries, which tell when each row was received"
        )
    for logs in landing.arrivals(warehouse, "waf_log", "waf_hourly"):
        merge_hourly_summary(
            table, hourly_counts(logs.table("waf_log")), logs.load.part("waf_log")
        )
    for logs in landing.arrivals(warehouse, "deliveries", "waf_hourly"):
        requests = logs.rows(WAF, *SUMMARY_KEY[1:], also=["received_at"])
        counts_by_arrival_date = hourly_counts(
            requests, f"{time_bucket('received_at', DAY)} AS received_at"
        )
        for load, counts in split_into_daily_loads(counts_by_arrival_date, logs.load):
            merge_hourly_summary(table, counts.drop("received_at"), load)
    return table.read().drop(EVENT_DATE)
