"""Register a warehouse's tables in the Spark SQL catalog, for dashboards and other SQL clients."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

from logloom.functions.sql import identifier, literal
from logloom.storage.schemas import PRIMARY_TIME
from logloom.storage.tables import LOAD_ID, Warehouse

DEFAULT_DATABASE = "logs"


def publish_tables(
    spark: SparkSession, warehouse_dir: str, database: str = DEFAULT_DATABASE
) -> list[str]:
    """Register every warehouse table as a view in the session catalog, and return the qualified view names.

    A qualified table such as ``raw.cdn`` keeps its database, and an unqualified one such as ``cdn`` goes in
    ``database``. Each view reads the table's folder directly, so there is no partition metadata to refresh: queries
    see the current rows and schema, and filters on ``event_date`` prune partitions.
    ``SHOW TBLPROPERTIES <name> ('primary_time')`` returns the time column. With a shared metastore one call covers
    all sessions; otherwise call this in each new session.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    tables_by_view = {}
    for name in warehouse.table_names():
        table_database, _, unqualified_name = name.rpartition(".")
        qualified_name = tuple(
            re.sub(r"\W", "_", part).lower()
            for part in (table_database or database, unqualified_name)
        )
        if tables_by_view.setdefault(qualified_name, name) != name:
            raise ValueError(
                f"{tables_by_view[qualified_name]} and {name} would share a name; choose another database"
            )
    if not tables_by_view:
        raise FileNotFoundError(f"there are no tables at {warehouse.path}")
    for (view_database, view), name in tables_by_view.items():
        table = warehouse.table(name)
        time_column = table.layout().time_column
        properties = (
            f"TBLPROPERTIES ('{PRIMARY_TIME}' = {literal(time_column)})"
            if time_column
            else ""
        )
        # Dropping a database deletes its location, so use a folder that contains no table data.
        location = literal(
            f"{table.folder.uri().rpartition('/')[0]}/_databases/{view_database}"
        )
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {identifier(view_database)} LOCATION {location}"
        )
        spark.sql(
            f"""CREATE OR REPLACE VIEW {identifier(view_database)}.{identifier(view)} WITH SCHEMA EVOLUTION {properties}
            AS SELECT * EXCEPT ({LOAD_ID}) FROM parquet.{identifier(table.folder.uri())}"""
        )
    return [".".join(qualified_name) for qualified_name in tables_by_view]
