"""Table schema storage and evolution, with column roles recorded as column metadata.

The schema is stored in ``_common_metadata``, the conventional Parquet schema file, which Spark prefers over the
footer of any data file. A plain read therefore includes columns found only in newer files and works on an empty table.
"""

from __future__ import annotations

import json
import threading
from collections.abc import Collection, Mapping

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from logloom.operators.frames import merge_schemas
from logloom.storage.folders import Folder

SCHEMA_FILE = "_common_metadata"

# Column roles, used as column metadata keys.
PRIMARY_TIME = "primary_time"
PARTITION = "partition"
BLOOM_FILTER = "bloom_filter"

_SPARK_SCHEMA_KEY = b"org.apache.spark.sql.parquet.row.metadata"
_SCHEMA_EVOLUTION_LOCK = threading.Lock()


def with_column_roles(
    schema: StructType, roles: Mapping[str, Collection[str | None]]
) -> StructType:
    """Return the schema with its column metadata replaced by ``roles``, a mapping of role to column names."""
    column_metadata = {
        name: {role: True for role in roles if name in roles[role]}
        for name in schema.names
    }
    return StructType(
        [
            StructField(
                column.name, column.dataType, True, column_metadata[column.name]
            )
            for column in schema
        ]
    )


def columns_with_role(schema: StructType, role: str) -> list[str]:
    """Return the names of the columns with the given role."""
    return [column.name for column in schema if column.metadata.get(role)]


def read_stored_schema(folder: Folder) -> StructType:
    """Read the schema of the table in ``folder``, or return an empty schema if the table does not exist."""
    if not folder.has(SCHEMA_FILE):
        return StructType()
    footer = pq.read_metadata(pa.BufferReader(folder.read_bytes(SCHEMA_FILE)))
    return StructType.fromJson(json.loads(footer.metadata[_SPARK_SCHEMA_KEY]))


def evolve_schema(folder: Folder, incoming: StructType) -> StructType:
    """Add new columns to the stored schema and return it. Types, primary time and partition columns cannot change."""
    with _SCHEMA_EVOLUTION_LOCK:
        stored = read_stored_schema(folder)
        layouts = [
            [columns_with_role(schema, role) for role in (PRIMARY_TIME, PARTITION)]
            for schema in (stored, incoming)
        ]
        if stored.names and layouts[0] != layouts[1]:
            raise ValueError(
                f"the table's primary time and partition columns are {layouts[0]}, not {layouts[1]}"
            )
        merged = merge_schemas([stored, incoming]).toNullable()
        merged = StructType(
            sorted(merged, key=lambda column: PARTITION in column.metadata)
        )
        if merged.names != stored.names:
            buffer = pa.BufferOutputStream()
            pq.write_metadata(
                to_arrow_schema(merged).with_metadata(
                    {_SPARK_SCHEMA_KEY: merged.json()}
                ),
                buffer,
            )
            folder.write(SCHEMA_FILE, buffer.getvalue().to_pybytes())
        return merged
