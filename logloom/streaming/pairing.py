"""Streaming join of WAF decisions with CDN responses.

Spark's built-in stream-stream join must either drop rows behind a watermark or keep unbounded state.
Instead, each side is stored by hour, and a micro-batch reads only the time ranges it can match.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from logloom.feeds.cdn import CDN
from logloom.functions.times import MINUTE
from logloom.operators.frames import cached, union_all, with_columns
from logloom.operators.lookup import salted_join
from logloom.plans.logs import Logs
from logloom.session import run_concurrently
from logloom.sources.replay import replay
from logloom.storage.folders import materialize
from logloom.storage.hours import append_by_hour, read_near_event_times
from logloom.storage.tables import EVENT_DATE, Layout, Load, Table, Warehouse
from logloom.streaming.sink import start_foreach_batch

PAIRS_TABLE = "request_pairs"
PAIR_COLUMNS = (
    "request_id",
    "waf_time",
    "cdn_time",
    "waf_action",
    "record_id",
    "response_status_code",
    "pop",
)
# CDN feed columns required by the join, in addition to the timestamp and position columns.
RESPONSE_COLUMNS = ("edge_request_id", "response_status_code", "pop")

_DECISION_COLUMNS = ("request_id", "waf_time", "waf_action")
_RESPONSE_SIDE_COLUMNS = (
    "request_id",
    "cdn_time",
    "record_id",
    "response_status_code",
    "pop",
)


def join_decisions_to_responses(
    decisions: DataFrame, responses: DataFrame, within_seconds: int
) -> DataFrame:
    """Join on request id, keeping pairs at most ``within_seconds`` apart where either side has ``is_new`` set.

    The join key includes a time bucket, so a frequently reused id is only compared with rows that are close in
    time. Ids that are skewed within a bucket are salted.
    """
    tolerance_micros = within_seconds * 1_000_000
    first_bucket = (
        f"floor((unix_seconds(waf_time) - {within_seconds}) / {2 * within_seconds})"
    )
    decisions = decisions.selectExpr(
        "*", f"explode(array({first_bucket}, {first_bucket} + 1)) AS _slice"
    )
    responses = with_columns(
        responses, _slice=f"floor(unix_seconds(cdn_time) / {2 * within_seconds})"
    )
    within_tolerance = (
        f"abs(unix_micros(waf_time) - unix_micros(cdn_time)) <= {tolerance_micros}"
    )
    decisions = decisions.withColumnRenamed("is_new", "new_decision")
    joined = salted_join(
        decisions, responses, ["request_id", "_slice"], both_sides=True
    )
    return joined.filter(f"{within_tolerance} AND (new_decision OR is_new)").selectExpr(
        *PAIR_COLUMNS
    )


def _union_with_stored_matches(
    new_rows: DataFrame,
    table: Table,
    other_side: DataFrame,
    time_column: str,
    within_seconds: int,
) -> DataFrame:
    """Union one side's new rows with its stored rows that match ``other_side`` on request id and approximate time."""
    flagged_rows = with_columns(new_rows, is_new="true")
    if not table.exists():
        return flagged_rows
    request_ids = other_side.select("request_id").distinct()
    stored_matches = read_near_event_times(
        table, other_side, time_column, within_seconds
    ).join(request_ids, "request_id", "left_semi")
    return flagged_rows.unionByName(
        with_columns(materialize(stored_matches), is_new="false")
    )


def start_pairing(
    waf_rows: DataFrame,
    cdn_requests: DataFrame,
    warehouse: Warehouse,
    within_seconds: int = MINUTE,
    interval: str | None = None,
) -> StreamingQuery:
    """Start the streaming join. Each pair is appended in the micro-batch in which its second row arrives."""
    both = union_decisions_and_responses(waf_rows, cdn_requests)
    process_batch = partial(append_pairs, warehouse, within_seconds=within_seconds)
    return start_foreach_batch(both, warehouse, PAIRS_TABLE, process_batch, interval)


def union_decisions_and_responses(
    waf_rows: DataFrame, cdn_requests: DataFrame
) -> DataFrame:
    """Union the decisions and responses that have a request id, filling the other side's columns with nulls."""
    waf = with_columns(waf_rows, waf_time="timestamp").select(*_DECISION_COLUMNS)
    cdn = with_columns(
        cdn_requests, request_id="edge_request_id", cdn_time="timestamp"
    ).select(*_RESPONSE_SIDE_COLUMNS)
    return union_all([waf, cdn]).filter("request_id IS NOT NULL")


def append_pairs(
    warehouse: Warehouse, both: DataFrame, load: Load, within_seconds: int = MINUTE
) -> None:
    """Append new pairs from a batch of ``union_decisions_and_responses``, and store its rows for future matches."""
    waf_table = warehouse.table(f"{PAIRS_TABLE}.waf")
    cdn_table = warehouse.table(f"{PAIRS_TABLE}.cdn")
    with cached(both):
        decisions = both.filter("waf_time IS NOT NULL").select(*_DECISION_COLUMNS)
        responses = both.filter("cdn_time IS NOT NULL").select(*_RESPONSE_SIDE_COLUMNS)
        pairs = join_decisions_to_responses(
            _union_with_stored_matches(
                decisions, waf_table, responses, "cdn_time", within_seconds
            ),
            _union_with_stored_matches(
                responses, cdn_table, decisions, "waf_time", within_seconds
            ),
            within_seconds,
        )
        # Write the pairs first: once stored, the batch would also join with its own copy and produce duplicates.
        warehouse.table(PAIRS_TABLE).append(pairs, load, Layout("waf_time"))
        run_concurrently(
            warehouse.spark,
            [
                partial(append_by_hour, waf_table, decisions, load, "waf_time"),
                partial(append_by_hour, cdn_table, responses, load, "cdn_time"),
            ],
        )


def stream_join_waf_cdn(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join WAF decisions with CDN responses, regardless of arrival order or lateness."""
    logs = Logs(spark, data_dir)
    warehouse = Warehouse.new(spark, output_dir)

    def start_query(waf_rows: DataFrame, cdn_records: DataFrame) -> StreamingQuery:
        requests = logs.with_table("cdn_records", cdn_records).rows(
            CDN, *RESPONSE_COLUMNS
        )
        return start_pairing(waf_rows, requests, warehouse)

    replay(logs, ["waf_log", "cdn_records"], start_query)
    return warehouse.table(PAIRS_TABLE).read().drop(EVENT_DATE)
