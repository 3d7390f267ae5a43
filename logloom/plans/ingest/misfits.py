"""Detect type mismatches: values that are present in the input but become null when cast to the declared type.

Each checked column gets an untyped raw column in the feed declaration that reads the same input, so the comparison
uses the same parsing rules as ingestion and needs no join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from logloom.feeds import FEEDS, FEEDS_BY_SOURCE
from logloom.feeds.declaration import Column, Derived, Feed, Field, parse_json_pointer
from logloom.functions.entries import lookup_entry
from logloom.functions.json import get_variant_path
from logloom.functions.numbers import INTEGER_TYPES
from logloom.functions.sql import identifier, literal, literals
from logloom.operators.frames import summarize, union_all
from logloom.operators.period import ALL_TIME, Period
from logloom.plans.logs import Logs, MissingRawInputError
from logloom.sources.records import TEXT_COLUMN

# Keys checked in numeric map columns: the statistics of a metric data point.
STATISTICS = ("max", "min", "sum", "count")

_LIST = "array<string>"
_NUMBERS = "map<string,double>"
_CHECKED_TYPES = ("boolean", "double", *INTEGER_TYPES, _LIST, _NUMBERS)
_RAW_EVENT_COLUMN = "event_as_sent"


def with_sent_values(feed: Feed) -> Feed:
    """Prune the feed to its checked columns, pairing each with a raw column that is null only if no value was sent."""
    columns = [
        Derived(_RAW_EVENT_COLUMN, f"try_parse_json({TEXT_COLUMN})", hidden=True),
        *feed.columns,
    ]
    columns += [
        _build_raw_column(field, feed) for field in _filter_checked_fields(feed.fields)
    ]
    each = feed.each
    if each:
        each = replace(
            each,
            fields=[
                *each.fields,
                *(
                    _build_raw_column(field, feed)
                    for field in _filter_checked_fields(each.fields)
                ),
            ],
        )
    selected_columns = [
        name
        for field in _get_checked_fields(feed)
        for name in (field.name, _raw_column_name(field))
    ]
    return replace(feed, columns=columns, each=each).only(selected_columns)


def _filter_checked_fields(fields: Sequence[Field]) -> list[Field]:
    return [
        field for field in fields if field.type in _CHECKED_TYPES and not field.hidden
    ]


def _get_checked_fields(feed: Feed) -> list[Field]:
    return _filter_checked_fields(
        [*feed.fields, *(feed.each.fields if feed.each else ())]
    )


def _raw_column_name(field: Field) -> str:
    return f"sent_{field.name}"


def _build_raw_column(field: Field, feed: Feed) -> Column:
    if field.type != _LIST:
        return Field(
            _raw_column_name(field),
            "map<string,json>" if field.type == _NUMBERS else "json",
            field.sources,
        )
    # A schema cannot read a field as both an array and a string, so all array fields share a second, untyped parse.
    raw_exprs = (
        f"try_variant_get({get_variant_path(_RAW_EVENT_COLUMN, parse_json_pointer(source))}, '$', 'string')"
        for source in field.sources
    )
    nulls = literals([None, *feed.null_markers])
    return Derived(
        _raw_column_name(field),
        f"nullif(size(array_except(array({', '.join(raw_exprs)}), array({nulls}))), 0)",
    )


def count_type_mismatches(df: DataFrame, feed: Feed) -> DataFrame:
    """Count populated, missing and mismatched values per checked column in rows read with ``with_sent_values(feed)``.

    All columns are counted in one aggregation, so each task emits a single row.
    """
    column_pairs = {}
    for field in _get_checked_fields(feed):
        typed_and_raw = identifier(field.name), identifier(_raw_column_name(field))
        if field.type == _NUMBERS:
            column_pairs |= {
                f"{field.name}.{key}": [
                    lookup_entry(map_col, key) for map_col in typed_and_raw
                ]
                for key in STATISTICS
            }
        else:
            column_pairs[field.name] = typed_and_raw

    def build_stats_expr(name: str, typed: str, raw: str) -> str:
        mismatch_time = f"if({typed} IS NULL AND {raw} IS NOT NULL, {identifier(feed.primary.name)}, NULL)"
        return f"""struct(
            {literal(name)} AS column_name, count({typed}) AS filled,
            count(*) - count({typed}) - count({mismatch_time}) AS missing, count({mismatch_time}) AS misfit,
            min({mismatch_time}) AS first_misfit, max({mismatch_time}) AS last_misfit)"""

    stats_sql = ", ".join(
        build_stats_expr(name, *pair) for name, pair in column_pairs.items()
    )
    totals = summarize(
        df, [], row_count="count(*)", checked=f"array({stats_sql})"
    ).filter("row_count > 0")
    return totals.selectExpr(f"{literal(feed.name)} AS feed", "inline(checked)")


def feed_misfit_values(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Count the input values that became null because of a type mismatch, per feed and typed column."""
    logs = Logs(spark, data_dir, period)
    delivery_feeds = FEEDS_BY_SOURCE["deliveries"]
    if missing := [source for source in FEEDS_BY_SOURCE if not logs.has(source)]:
        raise MissingRawInputError(
            f"stored tables do not show what was sent; this job needs the raw {missing}"
        )
    inputs = [
        *zip(
            logs.delivered_rows(*map(with_sent_values, delivery_feeds)), delivery_feeds
        ),
        *(
            (logs.rows(with_sent_values(feed)), feed)
            for feed in FEEDS.values()
            if feed not in delivery_feeds
        ),
    ]
    return union_all(count_type_mismatches(df, feed) for df, feed in inputs)
