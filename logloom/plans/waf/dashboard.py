"""WAF dashboard queries: five panels and four filter dropdowns over one time range."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.feeds.waf import WAF
from logloom.functions.sql import identifier, literals
from logloom.functions.times import HOUR, MINUTE, time_bucket
from logloom.operators.allow_list import select_allowed_fields
from logloom.operators.frames import summarize
from logloom.operators.period import Period
from logloom.operators.ranking import (
    top_values,
    top_values_approx,
    with_percent_of_total,
)
from logloom.plans.ingest.feeds import ingest_waf
from logloom.plans.logs import Logs
from logloom.plans.waf.headers import promote_headers

# Each filter applies to the column of the same name or, if that column is missing, to the corresponding header.
FILTER_FIELDS = (
    "host",
    "request_method",
    "waf_action",
    "request_path",
    "client_country_iso_code",
    "client_ip",
    "waf_requestid",
    "x_amz_cf_id",
    "user_agent",
)
# Sentinel value that disables a filter.
ALL = "All"

DROPDOWN_FIELDS = ("request_method", "waf_action", "client_country_iso_code")
MAX_DROPDOWN_VALUES = 10
MAX_DROPDOWN_HOSTS = 100
MAX_LATEST_ROWS = 100

PANEL_COLUMNS = tuple(name for name in WAF.stored if name != "http_headers")
# The request headers that the log panel shows as columns.
PANEL_HEADERS = (
    "accept",
    "accept-encoding",
    "accept-language",
    "host",
    "priority",
    "range",
    "referer",
    "sec-ch-ua",
    "sec-ch-ua-mobile",
    "sec-ch-ua-platform",
    "sec-fetch-dest",
    "sec-fetch-mode",
    "sec-fetch-site",
    "user-agent",
    "cache-control",
    "cloudfront-viewer-header-count",
    "cloudfront-viewer-header-order",
    "pragma",
    "x-amz-cf-id",
    "origin",
    "if-range",
    "sec-fetch-user",
    "upgrade-insecure-requests",
)


def filter_field_expr(log: DataFrame, field_name: str) -> str:
    """Return the SQL expression for a filter field. In a stored table it is always a column, so filters push down."""
    return (
        field_name
        if field_name in log.columns
        else WAF.promoted.get(field_name, field_name)
    )


@dataclass(frozen=True)
class View(Period):
    """A dashboard's time range, with inclusive bounds, and optional filters on the ``FILTER_FIELDS``.

    Each filter lists values to match exactly. It is disabled if it has no non-empty values or contains ``ALL``.
    """

    selections: Mapping[str, Sequence[str | None] | None] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if unknown := set(self.selections) - set(FILTER_FIELDS):
            raise ValueError(
                f"unknown selections {sorted(unknown)}; there are {list(FILTER_FIELDS)}"
            )
        if any(isinstance(values, str) for values in self.selections.values()):
            raise TypeError("a selection is a list of values, not one text")

    @classmethod
    def two_days_to(cls, end: datetime, **selections: Sequence[str]) -> View:
        """Create a view of the two days ending at ``end``, the dashboard's default range."""
        return cls(end - timedelta(days=2), end, selections)

    def matching(self, log: DataFrame) -> DataFrame:
        """Return the rows in the time range that match every active filter."""
        log = self.in_range(log)
        for name, selected_values in self.selections.items():
            values = [value for value in selected_values or () if value]
            if values and ALL not in values:
                log = log.filter(
                    f"{filter_field_expr(log, name)} IN ({literals(values)})"
                )
        return log


# Used by the jobs when no view is passed.
DEFAULT_VIEW = View.two_days_to(datetime(2024, 3, 4, tzinfo=UTC))


def requests_over_time(
    log: DataFrame, view: View, bucket_seconds: int, by: Sequence[str] = ()
) -> DataFrame:
    """Count matching requests per time bucket and ``by`` columns, in time order. Empty buckets are omitted."""
    if bucket_seconds <= 0:
        raise ValueError("the bucket width must be positive")
    bucket_expr = f"{time_bucket('timestamp', bucket_seconds)} AS bucket"
    return summarize(
        view.matching(log), [bucket_expr, *by], requests="count(*)"
    ).orderBy("bucket", *by)


def count_requests_by(log: DataFrame, view: View, column: str) -> DataFrame:
    """Count matching requests per value of ``column``, with each value's percentage of the total."""
    return with_percent_of_total(
        summarize(view.matching(log), [column], requests="count(*)"), "requests"
    )


def latest_rows(
    log: DataFrame,
    view: View,
    limit: int = MAX_LATEST_ROWS,
    columns: Sequence[str] = PANEL_COLUMNS,
    headers: Sequence[str] = PANEL_HEADERS,
    allow_list: Sequence[str] | None = None,
) -> DataFrame:
    """Return the latest matching rows, newest first, with the ``columns`` present in the log and the ``headers``.

    An ``allow_list`` overrides both and selects exactly the same fields as an export with that list.
    """
    latest = (
        view.matching(log)
        .orderBy(F.desc("timestamp"), F.asc_nulls_last("request_id"))
        .limit(limit)
    )
    if allow_list is not None:
        return select_allowed_fields(
            latest.drop(*WAF.promoted), "http_headers", allow_list
        )
    promoted = promote_headers(latest, headers)
    output_columns = [
        name for name in columns if name in log.columns
    ] + promoted.columns[len(log.columns) :]
    return promoted.selectExpr(*map(identifier, output_columns))


def hosts(log: DataFrame, view: View, limit: int = MAX_DROPDOWN_HOSTS) -> DataFrame:
    """Return the first ``limit`` distinct hosts in the view's range, sorted. Dropdowns ignore the view's filters."""
    distinct_hosts = (
        view.in_range(log)
        .selectExpr(f"{filter_field_expr(log, 'host')} AS host")
        .distinct()
    )
    return distinct_hosts.orderBy(F.asc_nulls_last("host")).limit(limit)


def _read_waf_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return Logs(spark, data_dir).searchable_waf_log()


def waf_requests_over_time(
    spark: SparkSession,
    data_dir: str,
    view: View = DEFAULT_VIEW,
    bucket_seconds: int = 5 * MINUTE,
) -> DataFrame:
    """Count WAF requests per time bucket."""
    return requests_over_time(_read_waf_log(spark, data_dir), view, bucket_seconds)


def waf_actions_over_time(
    spark: SparkSession,
    data_dir: str,
    view: View = DEFAULT_VIEW,
    bucket_seconds: int = HOUR,
) -> DataFrame:
    """Count WAF requests per time bucket and action."""
    return requests_over_time(
        _read_waf_log(spark, data_dir), view, bucket_seconds, by=["waf_action"]
    )


def waf_requests_by_country(
    spark: SparkSession, data_dir: str, view: View = DEFAULT_VIEW
) -> DataFrame:
    """Count WAF requests by client country."""
    return count_requests_by(
        _read_waf_log(spark, data_dir), view, "client_country_iso_code"
    )


def waf_requests_by_action(
    spark: SparkSession, data_dir: str, view: View = DEFAULT_VIEW
) -> DataFrame:
    """Count WAF requests by the action taken."""
    return count_requests_by(_read_waf_log(spark, data_dir), view, "waf_action")


def waf_latest_logs(
    spark: SparkSession,
    data_dir: str,
    view: View = DEFAULT_VIEW,
    columns: Sequence[str] = PANEL_COLUMNS,
    headers: Sequence[str] = PANEL_HEADERS,
    allow_list: Sequence[str] | None = None,
) -> DataFrame:
    """Return the latest 100 WAF log rows with their common headers as columns."""
    return latest_rows(
        _read_waf_log(spark, data_dir),
        view,
        columns=columns,
        headers=headers,
        allow_list=allow_list,
    )


def waf_host_picker(
    spark: SparkSession, data_dir: str, view: View = DEFAULT_VIEW
) -> DataFrame:
    """List the options for the dashboard's host dropdown."""
    return hosts(_read_waf_log(spark, data_dir), view)


def waf_picker_top_values(
    spark: SparkSession, data_dir: str, view: View = DEFAULT_VIEW
) -> DataFrame:
    """List the ten most frequent methods, actions and countries for the dashboard's dropdowns."""
    return top_values(
        view.in_range(_read_waf_log(spark, data_dir)),
        DROPDOWN_FIELDS,
        MAX_DROPDOWN_VALUES,
    )


def waf_top_values_approx(
    spark: SparkSession, data_dir: str, view: View = View()
) -> DataFrame:
    """Estimate the top ten dropdown values, client IPs and paths without shuffling every distinct value."""
    fields = (*DROPDOWN_FIELDS, "client_ip", "request_path")
    return top_values_approx(
        view.in_range(_read_waf_log(spark, data_dir)), fields, MAX_DROPDOWN_VALUES
    )


def waf_deliveries_to_dashboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest raw WAF deliveries into a typed table, then count its requests by hour and action."""
    return requests_over_time(
        ingest_waf(spark, data_dir, output_dir), View(), HOUR, by=["waf_action"]
    )
