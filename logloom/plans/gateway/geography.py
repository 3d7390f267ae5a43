"""Geolocate gateway requests by postal code."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from logloom.feeds.gateway import GATEWAY
from logloom.functions.sql import identifier, literal
from logloom.operators.dedupe import latest_per_key
from logloom.operators.frames import with_columns
from logloom.operators.lookup import lookup_join
from logloom.operators.period import ALL_TIME, Period
from logloom.plans.logs import Logs
from logloom.sources.http import POSITION_COLUMNS

# Default area filters, mapping a lookup table column to the value to match.
DEFAULT_AREAS = {"continent": "EU", "country": "US"}


def current_locations(entries: DataFrame) -> DataFrame:
    """Return the latest entry per postal code, without merging fields from earlier entries."""
    return latest_per_key(entries, ["postal_code"], ["entry_id"])


def with_location(requests: DataFrame, entries: DataFrame) -> DataFrame:
    """Look up each request's ``postalCode`` and add a ``matched`` flag and ``geo_*`` location columns."""
    geo_columns = [
        f"{name} AS geo_{name}"
        for name in entries.columns
        if name not in ("postal_code", "entry_id")
    ]
    locations = current_locations(entries).selectExpr(
        "postal_code AS postalCode", "true AS matched", *geo_columns
    )
    return with_columns(
        lookup_join(requests, locations, ["postalCode"]), matched="matched IS NOT NULL"
    )


def filter_by_areas(
    requests: DataFrame, entries: DataFrame, areas: Mapping[str, str]
) -> DataFrame:
    """Return one row per request and matching area in a single pass; ``selection`` names the matched column."""
    match_exprs = ", ".join(
        f"if({identifier(column)} = {literal(value)}, {literal(column)}, NULL)"
        for column, value in areas.items()
    )
    postal_codes = current_locations(entries).selectExpr(
        "postal_code AS postalCode", f"explode(array({match_exprs})) AS selection"
    )
    return lookup_join(
        requests, postal_codes.filter("selection IS NOT NULL"), ["postalCode"], "inner"
    )


def enrich_gateway_by_postal_code(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Enrich every gateway request with its location from the postal code lookup table."""
    logs = Logs(spark, data_dir, period)
    columns = ("timestamp", "requestId", "postalCode")
    return with_location(
        logs.rows(GATEWAY, *columns).selectExpr(*POSITION_COLUMNS, *columns),
        logs.table("locations"),
    )


def filter_gateway_by_geography(
    spark: SparkSession,
    data_dir: str,
    areas: Mapping[str, str] = DEFAULT_AREAS,
    period: Period = ALL_TIME,
) -> DataFrame:
    """Return gateway requests whose postal code is in a selected continent or country."""
    logs = Logs(spark, data_dir, period)
    columns = ("timestamp", "requestId", "postalCode", "routePath", "statusCode")
    filtered = filter_by_areas(
        logs.rows(GATEWAY, *columns), logs.table("locations"), areas
    )
    return filtered.selectExpr("selection", *POSITION_COLUMNS, *columns)
