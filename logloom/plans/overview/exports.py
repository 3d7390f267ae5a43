"""Export full logs for external consumers, restricted to allow-listed fields."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from logloom.feeds import FEEDS
from logloom.feeds.waf import WAF
from logloom.functions.sql import identifier, literal
from logloom.operators.allow_list import select_allowed_fields
from logloom.operators.frames import union_all, with_columns
from logloom.operators.period import ALL_TIME, Period
from logloom.plans.logs import Logs
from logloom.session import run_concurrently
from logloom.storage.tables import Warehouse

# Job defaults: the logs to export, each with its map column, and the fields to include.
DEFAULT_LOGS = {"waf": "http_headers", "gateway": "auto_key_value_map"}
DEFAULT_ALLOW_LIST = (
    "timestamp",
    "request_id",
    "waf_action",
    "requestId",
    "routePath",
    "host",
    "user-agent",
    "x-app.build",
    "took",
)


def export_log(
    log_df: DataFrame, map_column: str, allow_list: Sequence[str], folder: str
) -> DataFrame:
    """Write the log's allow-listed fields as plain Parquet and read them back, without a shuffle.

    The folder must not exist yet, so that files from an earlier, less restrictive export are never shared.
    """
    allowed_df = select_allowed_fields(log_df, map_column, allow_list)
    allowed_df.write.parquet(folder)
    return log_df.sparkSession.read.schema(allowed_df.schema).parquet(folder)


def export_allowed_fields(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    allow_list: Sequence[str] = DEFAULT_ALLOW_LIST,
    map_columns: Mapping[str, str] = DEFAULT_LOGS,
    period: Period = ALL_TIME,
) -> DataFrame:
    """Export only allow-listed columns and map entries, to avoid leaking sensitive data such as cookies.

    Each log is written to a folder named after it under ``output_dir``, which must be empty. Returns the union of
    all exports, with columns cast to string where their types differ between logs.
    """
    logs = Logs(spark, data_dir, period)
    output_root = Warehouse.new(spark, output_dir).path

    def export_feed(name: str, map_column: str) -> DataFrame:
        allowed_columns = [
            column for column in FEEDS[name].row_columns if column in allow_list
        ]
        log_df = (
            logs.table("waf_log")
            if name == WAF.name
            else logs.rows(FEEDS[name], map_column, *allowed_columns)
        )
        return export_log(
            log_df, map_column, allow_list, f"{output_root}/{name}"
        ).selectExpr(f"{literal(name)} AS feed", "*")

    exports = run_concurrently(
        spark, [partial(export_feed, *item) for item in map_columns.items()]
    )
    cast_columns = {
        name for df in exports for name, _ in set(df.dtypes) - set(exports[0].dtypes)
    }
    return union_all(
        with_columns(
            df, **{name: f"string({identifier(name)})" for name in cast_columns}
        )
        for df in exports
    )
