"""HTTP ingestion of posted JSON arrays, each addressed to a table and a transform."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from logloom.functions import json
from logloom.functions.sql import literal, literals
from logloom.operators.frames import (
    MetricsCollector,
    evaluate_once,
    summarize,
    with_columns,
)
from logloom.operators.lookup import lookup_join
from logloom.sources.records import (
    ERROR_COLUMN,
    RAW_COLUMN,
    TEXT_COLUMN,
    UNROUTED,
    Records,
    origin_columns,
)

POSITION_COLUMNS = ("batch_id", "event_pos")

_BODY_HASH = "string(xxhash64(body))"


def route(batches: DataFrame, routes_df: DataFrame) -> DataFrame:
    """Look up each batch's route and set ``transform_name`` and ``feed``. Both are null if no route matches.

    A batch without a transform name uses its table's default route, with ties broken by lowest ``route_id``.
    """
    route_keys_df = routes_df.selectExpr(
        "*",
        "explode(array(if(transform_name != '', transform_name, NULL), if(is_default, '', NULL))) AS asked",
    )
    lookup_df = summarize(
        route_keys_df,
        ["table_name", "asked"],
        transform_name="min_by(transform_name, route_id)",
        feed="min_by(feed, route_id)",
    )
    keyed_batches_df = batches.selectExpr(
        "* EXCEPT (transform_name)", "coalesce(transform_name, '') AS asked"
    )
    return lookup_join(keyed_batches_df, lookup_df, ["table_name", "asked"]).drop(
        "asked"
    )


def override_routes(
    routes_df: DataFrame,
    feed: str,
    replaced_feeds: Sequence[str],
    route_keys: Sequence[Sequence[str]],
) -> DataFrame:
    """Redirect ``replaced_feeds`` to ``feed``, and route each (table, transform) pair in ``route_keys`` to it.

    A reassigned route keeps its ``is_default`` flag.
    """
    key_conditions = [
        f"(table_name = {literal(table)} AND transform_name = {literal(transform)})"
        for table, transform in route_keys
    ]
    is_overridden = " OR ".join(
        [f"feed IN ({literals([feed, *replaced_feeds])})", *key_conditions]
    )
    routes_df = with_columns(
        routes_df, feed=f"if({is_overridden}, {literal(feed)}, feed)"
    )
    if not route_keys:
        return routes_df
    values_sql = ", ".join(
        f"(0L, {literals([*route_key, feed])}, false)" for route_key in route_keys
    )
    new_routes_df = routes_df.sparkSession.sql(
        f"VALUES {values_sql} AS added(route_id, table_name, transform_name, feed, is_default)"
    )
    return routes_df.unionByName(new_routes_df)


def posted_records(
    batches: DataFrame,
    tally: MetricsCollector | None = None,
    routed: str = "(feed IS NOT NULL)",
) -> Records:
    """Explode the batches returned by ``route`` into one record per event.

    A batch whose ``feed`` fails the ``routed`` condition produces one ``unrouted`` row, and a batch whose body
    is not a JSON array produces one ``bad_body`` row. The quarantine stores the full body so that the sender can
    resubmit it. Events carry only its hash, because Spark holds all events of a body in memory at once.
    """
    passthrough_columns = ("table_name", "received_at", *origin_columns(batches))
    context_columns = ("batch_id", "transform_name", "feed", *passthrough_columns)
    parsed_df = evaluate_once(
        batches, "events", f"if({routed}, {json.array_elements('body')}, NULL)"
    )
    if tally:
        parsed_df = tally.watch(
            parsed_df, records="if(events IS NULL, 1, size(events))"
        )
    error_expr = f"CASE WHEN NOT {routed} THEN '{UNROUTED}' WHEN events IS NULL THEN 'bad_body' END"
    events_df = evaluate_once(parsed_df, "reference", _BODY_HASH).selectExpr(
        *context_columns,
        "reference",
        f"{error_expr} AS {ERROR_COLUMN}",
        "coalesce(events, array(body)) AS events",
    )
    records_df = events_df.selectExpr(
        "* EXCEPT (events)", "posexplode(events) AS (event_pos, event)"
    ).selectExpr(
        *context_columns,
        f"if({ERROR_COLUMN} IS NULL, event_pos, NULL) AS event_pos",
        f"if({ERROR_COLUMN} IS NULL, event, NULL) AS {TEXT_COLUMN}",
        ERROR_COLUMN,
        f"if({ERROR_COLUMN} IS NULL, reference, event) AS {RAW_COLUMN}",
    )
    originals_df = batches.selectExpr(
        "string(batch_id) AS source_id", f"{_BODY_HASH} AS raw", "body AS original"
    )
    return Records(
        records_df,
        "http_batches",
        POSITION_COLUMNS,
        passthrough_columns,
        originals=originals_df,
    )


def with_status(records: Records) -> DataFrame:
    """Return posted records with a ``status`` column and their JSON text in ``event``."""
    return records.frame.selectExpr(
        "*",
        f"coalesce({ERROR_COLUMN}, if(startswith({TEXT_COLUMN}, '{{'), 'ok', 'bad_json')) AS status",
        f"if({ERROR_COLUMN} IS NULL, {TEXT_COLUMN}, {RAW_COLUMN}) AS event",
    )
