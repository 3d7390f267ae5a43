"""Applies a feed declaration to raw records.

Normalization is a chain of projections with no shuffles or Python UDFs, and works on both batch and
streaming DataFrames. Steps run in order: null markers, type conversion, defaults, derived columns.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from json import dumps

from pyspark.sql import DataFrame

from logloom.feeds.declaration import CatchAll, Feed, Field
from logloom.feeds.layouts import DOCUMENT_COLUMN, DelimitedLayout, JsonLayout
from logloom.feeds.types import convert, raw_type
from logloom.functions import json
from logloom.functions.sql import identifier, identifiers, literal, literals
from logloom.operators.derive import derive
from logloom.operators.frames import evaluate_once
from logloom.operators.period import ALL_TIME, Period
from logloom.sources.records import (
    ERROR_COLUMN,
    FILE_PATH,
    RAW_COLUMN,
    TEXT_COLUMN,
    UNROUTED,
    Records,
)
from logloom.storage.quarantine import BAD_TIME, REJECT_COLUMN

EVENT_TIME = "_time"

Layout = DelimitedLayout | JsonLayout


def normalize(records: Records, feed: Feed, *, keep_rejects: bool = False) -> DataFrame:
    """Parse records into the feed's typed rows, with the record position columns first.

    A record is rejected if it does not match the feed's layout or has no valid event time. With
    ``keep_rejects`` it is kept as a row with a null event time and its quarantine entry in ``REJECT_COLUMN``.
    """
    layout = _build_layout(feed)
    input_columns = records.frame.columns
    df = evaluate_once(
        layout.parse(records.frame), EVENT_TIME, _time(feed, layout, input_columns)
    )
    if keep_rejects:
        feed_name = literal(feed.name)
        feed_expr = (
            f"if({ERROR_COLUMN} = '{UNROUTED}', feed, {feed_name})"
            if records.has_unrouted
            else feed_name
        )
        entry = quarantine_entry(records, feed_expr, _reject_reason_expr(layout))
        df = evaluate_once(
            df, REJECT_COLUMN, f"if({EVENT_TIME} IS NULL, {entry}, NULL)"
        )
    else:
        df = df.filter(f"{EVENT_TIME} IS NOT NULL")

    df = derive(df, _column_expressions(feed, layout, input_columns), feed.functions)
    position = list(records.position)
    if feed.each:
        df = _explode_events(df.drop(TEXT_COLUMN, DOCUMENT_COLUMN), feed)
        position.append(feed.each.position)
    columns = dict.fromkeys(
        [
            *position,
            *records.kept,
            *feed.row_columns,
            *([REJECT_COLUMN] if keep_rejects else []),
        ]
    )
    return df.selectExpr(*map(identifier, columns))


def normalize_feeds(
    records: Records, feeds: Sequence[Feed], period: Period = ALL_TIME
) -> DataFrame:
    """Normalize several JSON feeds without ``each`` in a single parse, routing records by their ``feed`` column.

    Each row contains ``feed``, the record position, and the typed columns in a struct named after that feed.
    """
    layout = JsonLayout(field for feed in feeds for field in feed.fields)
    input_columns = records.frame.columns
    df = period.in_range(
        _add_event_time(records, feeds, layout).filter(f"{EVENT_TIME} IS NOT NULL"),
        EVENT_TIME,
    )
    for feed in feeds:
        struct = f"if(feed = {literal(feed.name)}, struct({identifiers(feed.stored)}), NULL) AS {identifier(feed.name)}"
        derived_df = derive(
            df, _column_expressions(feed, layout, input_columns), feed.functions
        )
        df = derived_df.selectExpr(*map(identifier, df.columns), struct)
    return df.selectExpr(
        "feed", *records.position, *(identifier(feed.name) for feed in feeds)
    )


def with_event_time(records: Records, feeds: Sequence[Feed]) -> DataFrame:
    """Add ``EVENT_TIME`` (null for rejected records) in a single pass that parses only the time fields.

    If several feeds are given, all must be JSON and the records must have a ``feed`` column naming their feed.
    """
    layout = (
        _build_layout(feeds[0].only([]))
        if len(feeds) == 1
        else JsonLayout(feed.primary for feed in feeds)
    )
    return _add_event_time(records, feeds, layout)


def _add_event_time(
    records: Records, feeds: Sequence[Feed], layout: Layout
) -> DataFrame:
    feeds_by_expr = defaultdict(list)
    for feed in feeds:
        feeds_by_expr[_time(feed, layout, records.frame.columns)].append(feed.name)
    feed_expr = _feed_name_expr(records, feeds)
    cases = " ".join(
        f"WHEN {feed_expr} IN ({literals(names)}) THEN {expr}"
        for expr, names in feeds_by_expr.items()
    )
    return evaluate_once(layout.parse(records.frame), EVENT_TIME, f"CASE {cases} END")


def get_rejected_records(records: Records, feeds: Sequence[Feed]) -> DataFrame:
    """Return quarantine entries for the records that ``feeds`` reject; see ``with_event_time``."""
    entry = quarantine_entry(
        records,
        _feed_name_expr(records, feeds),
        _reject_reason_expr(_build_layout(feeds[0])),
    )
    rejected_df = (
        with_event_time(records, feeds)
        .filter(f"{EVENT_TIME} IS NULL")
        .selectExpr(f"inline(array({entry}))")
    )
    return records.with_originals(rejected_df)


def quarantine_entry(records: Records, feed: str, reason: str) -> str:
    """Build a struct expression with a record's quarantine columns, plus its file path if available."""
    file_field = f", {FILE_PATH}" if FILE_PATH in records.frame.columns else ""
    return f"""struct(
        {literal(records.source)} AS source, {quarantine_position(records)},
        {reason} AS reason, {RAW_COLUMN} AS raw, string({feed}) AS feed{file_field})"""


def quarantine_position(records: Records) -> str:
    """Map a record's position to the quarantine columns ``source_id``, ``record_pos`` and ``piece_pos``."""
    source_id, *position_columns = records.position
    record_pos = next(
        (column for column in position_columns if column != "piece_pos"), "NULL"
    )
    piece_pos = "piece_pos" if "piece_pos" in position_columns else "NULL"
    return f"string({source_id}) AS source_id, int({record_pos}) AS record_pos, int({piece_pos}) AS piece_pos"


def _feed_name_expr(records: Records, feeds: Sequence[Feed]) -> str:
    return "feed" if "feed" in records.frame.columns else literal(feeds[0].name)


def _build_layout(feed: Feed) -> Layout:
    return (
        DelimitedLayout(feed.delimiter, feed.width)
        if feed.delimiter
        else JsonLayout(feed.fields)
    )


def _reject_reason_expr(layout: Layout) -> str:
    return f"coalesce({ERROR_COLUMN}, if({DOCUMENT_COLUMN} IS NULL, {literal(layout.fault)}, '{BAD_TIME}'))"


def _column_expressions(
    feed: Feed, layout: Layout, input_columns: Sequence[str]
) -> Iterator[tuple[str, str]]:
    """Yield (name, SQL expression) pairs for the columns parsed from the record, then the derived columns."""
    for column in feed.columns:
        if isinstance(column, Field):
            yield column.name, (
                EVENT_TIME
                if column.primary
                else _field_expr(column, layout, feed.null_markers, input_columns)
            )
        elif isinstance(column, CatchAll):
            yield column.name, json.extract_unknown_members(
                TEXT_COLUMN, layout.top_level_keys
            )
    yield from ((column.name, column.sql) for column in feed.derived)


def _time(feed: Feed, layout: Layout, input_columns: Sequence[str]) -> str:
    return f"if({DOCUMENT_COLUMN} IS NULL, NULL, {_field_expr(feed.primary, layout, feed.null_markers, input_columns)})"


def _field_expr(
    field: Field,
    layout: Layout,
    null_markers: Sequence[str],
    input_columns: Sequence[str],
) -> str:
    return _convert_or_default(field, _raw(field, layout, null_markers, input_columns))


def _raw(
    field: Field,
    layout: Layout,
    null_markers: Sequence[str],
    input_columns: Sequence[str],
) -> str:
    """Build an expression for the first non-null raw value among the field's sources."""
    values = []
    for source in field.sources:
        if isinstance(source, str) and source.startswith("@"):
            source_value = value = (
                f"string({identifier(source[1:]) if source[1:] in input_columns else 'NULL'})"
            )
        else:
            source_value = layout.value(source, raw_type(field.type))
            value = layout.fitting(source, field.type)
        if null_markers and raw_type(field.type) == "string":
            value = f"if({source_value} IN ({literals(null_markers)}), NULL, {value})"
        values.append(value)
    return values[0] if len(values) == 1 else f"coalesce({', '.join(values)})"


def _convert_or_default(field: Field, raw: str) -> str:
    """Convert the raw value to the field's type, falling back to the field's default."""
    value = convert(raw, field.type, field.format)
    if field.default is None:
        return value
    default = literal(
        field.default if isinstance(field.default, str) else dumps(field.default)
    )
    if raw_type(field.type) != "string":
        default = f"from_json({default}, '{raw_type(field.type)}')"
    return f"coalesce({value}, {convert(default, field.type, field.format)})"


def _explode_events(df: DataFrame, feed: Feed) -> DataFrame:
    """Explode the array named by ``feed.each`` into one row per element. A rejected event stays a single row."""
    each = feed.each
    layout = JsonLayout(feed.each.fields)
    array_expr = f"if({EVENT_TIME} IS NULL, NULL, {identifier(each.column)})"
    exploded_df = df.selectExpr(
        "*",
        f"posexplode_outer({array_expr}) AS ({identifier(each.position)}, {TEXT_COLUMN})",
    )
    field_exprs = [
        (field.name, _field_expr(field, layout, feed.null_markers, df.columns))
        for field in each.fields
    ]
    return (
        derive(layout.parse(exploded_df), field_exprs) if field_exprs else exploded_df
    )
