"""Jobs driven by user-supplied feed declarations and SQL transformation steps."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from importlib.resources import files
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from logloom.feeds.declaration import Feed
from logloom.feeds.gateway import GATEWAY
from logloom.functions.sql import identifier, may_reference_column
from logloom.operators.derive import derive
from logloom.plans.ingest.loading import load_records, read_typed_rows
from logloom.plans.logs import Logs
from logloom.sources import http
from logloom.storage.tables import Warehouse

GATEWAY_FUNCTIONS = {
    "class_of_status": """(code BIGINT) RETURNS STRING
        RETURN if(code >= 100 AND code <= 599, concat(code div 100, 'xx'), 'other')""",
    "host_of_url": """(address STRING) RETURNS STRING
        RETURN if(contains(address, '://'), lower(regexp_extract(address, '://([^/:?#]*)', 1)), NULL)""",
}
GATEWAY_STEPS = (
    ("status_class", "class_of_status(statusCode)"),
    ("api_host", "host_of_url(url)"),
    ("routePath", "coalesce(routePath, 'unmatched')"),
    ("label", "concat(api_host, ' ', routePath, ' ', status_class)"),
)


def ingest_declared_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    declaration: Mapping[str, Any] | None = None,
    records_of: str = "waf",
) -> DataFrame:
    """Load any feed's records into a table defined by a user-supplied declaration.

    ``declaration`` defaults to ``waf_decisions.json``, which defines a narrow table of WAF decisions.
    """
    if declaration is None:
        declaration = json.loads(
            files(__package__).joinpath("waf_decisions.json").read_text()
        )
    feed = Feed.from_dict(declaration)
    warehouse = Warehouse(spark, output_dir)
    logs = Logs(spark, data_dir)
    source = logs.source_of_feed.get(records_of, "deliveries")
    for batch in logs.arrivals(warehouse, source, feed.name):
        load_records(
            warehouse, batch.dealt_out(source).records(records_of), feed, batch.load
        )
    return read_typed_rows(warehouse, feed)


def derive_with_feed_functions(
    spark: SparkSession,
    data_dir: str,
    functions: Mapping[str, str] = GATEWAY_FUNCTIONS,
    steps: Sequence[tuple[str, str]] = GATEWAY_STEPS,
) -> DataFrame:
    """Label gateway requests by host, route and status class using user-defined SQL functions."""
    input_columns = [
        name
        for name in GATEWAY.stored
        if any(may_reference_column(sql, name) for _, sql in steps)
    ]
    derived = derive(
        Logs(spark, data_dir).rows(GATEWAY, *input_columns), steps, functions
    )
    return derived.selectExpr(*http.POSITION_COLUMNS, *map(identifier, dict(steps)))
