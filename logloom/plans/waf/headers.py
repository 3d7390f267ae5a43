"""Profile the request headers in the WAF log and promote them to columns."""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from logloom.functions.entries import deduplicate_entries
from logloom.functions.sql import identifier, literal
from logloom.operators.frames import cached, evaluate_once, summarize
from logloom.operators.period import ALL_TIME, Period
from logloom.plans.logs import Logs

# Query planning time and memory grow superlinearly with the number of columns.
MAX_HEADER_COLUMNS = 10_000


class TooManyHeadersError(ValueError):
    """Raised when the number of distinct header keys exceeds the column limit."""


def build_header_column_names(
    keys: Sequence[str], taken: Sequence[str] = ()
) -> dict[str, str]:
    """Map each header key to a unique column name, e.g. ``user-agent`` to ``header_user_agent``.

    Spark column names are case-insensitive, so collisions get the suffixes ``_2``, ``_3`` and so on.
    Lowercase keys have priority for the unsuffixed name.
    """
    used_names = {name.lower() for name in taken}
    column_names = {}
    for key in sorted(keys, key=lambda key: (key != key.lower(), key)):
        base_name = "header_" + re.sub(r"[^a-z0-9]", "_", key.lower())
        candidates = (
            base_name if suffix == 1 else f"{base_name}_{suffix}" for suffix in count(1)
        )
        column_names[key] = next(name for name in candidates if name not in used_names)
        used_names.add(column_names[key])
    return {key: column_names[key] for key in keys}


def promote_headers(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add one column per header key, using the first value if a header is repeated."""
    exprs = (
        f"_headers[{literal(key)}] AS {name}"
        for key, name in build_header_column_names(keys, df.columns).items()
    )
    with_header_map = evaluate_once(
        df, "_headers", f"map_from_entries({deduplicate_entries('http_headers')})"
    )
    return with_header_map.selectExpr(*map(identifier, df.columns), *exprs)


def header_inventory(df: DataFrame) -> DataFrame:
    """Return the request count, distinct value count, and first and last seen times for each header key."""
    headers = df.selectExpr(
        "timestamp", f"inline({deduplicate_entries('http_headers')}) AS (header, value)"
    )
    return summarize(
        headers,
        ["header"],
        requests="count(*)",
        distinct_values="count(DISTINCT value)",
        first_seen="min(timestamp)",
        last_seen="max(timestamp)",
    )


def promote_all_headers(
    df: DataFrame, max_columns: int = MAX_HEADER_COLUMNS
) -> DataFrame:
    """Add a column for every header key. Raise ``TooManyHeadersError`` rather than drop keys over the limit.

    Header names are client-controlled, so they are counted on the executors before being collected to the driver.
    """
    distinct_keys = (
        df.selectExpr("explode(http_headers.key) AS key")
        .filter("key IS NOT NULL")
        .distinct()
    )
    with cached(distinct_keys) as keys:
        if (num_keys := keys.count()) > max_columns:
            raise TooManyHeadersError(
                f"{num_keys} header keys are more than the {max_columns} columns allowed; shorten the period, "
                "or choose keys with header_inventory and pass them to promote_headers"
            )
        return promote_headers(df, sorted(row.key for row in keys.collect()))


def waf_header_inventory(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Count how often each request header occurs, to help choose which to promote to columns."""
    return header_inventory(Logs(spark, data_dir, period).table("waf_log"))


def waf_expand_all_headers(
    spark: SparkSession,
    data_dir: str,
    period: Period = ALL_TIME,
    max_columns: int = MAX_HEADER_COLUMNS,
) -> DataFrame:
    """Promote every header key in the WAF log to its own column."""
    return promote_all_headers(
        Logs(spark, data_dir, period).table("waf_log"), max_columns
    )
