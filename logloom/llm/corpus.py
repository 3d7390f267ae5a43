"""Shared operator utilities, including the word pattern and a join key for rows with non-unique ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from logloom.functions.sql import literal
from logloom.storage.folders import materialize

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = literal(r"[^\x20\x09-\x0D]+")

ROW_KEY = ["_id", "_hash"]

# Replaces null ids and sorts after all other ids.
NULL_ID_SENTINEL = 2**63 - 1

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def materialize_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and have Spark delete its upstream shuffle files.

    Otherwise they compete with the next phase's shuffle files for executor disk space until garbage collection.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def null_safe_hash(*values: str) -> str:
    """Return a SQL expression for a 64-bit hash of the values and their null flags."""
    return f"xxhash64({', '.join(f'{value}, {value} IS NULL' for value in values)})"


def select_with_row_key(
    df: DataFrame,
    *columns: str,
    id_column: str = "doc_id",
    content: Sequence[str] = ("text",),
) -> DataFrame:
    """Select the ``ROW_KEY`` columns followed by the expressions in ``columns``.

    The key is non-null and deterministic, so results can be joined back to their source rows. Rows share
    a key only if both their id and ``content`` match. Keys sort by id, with null ids last.
    """
    return df.selectExpr(
        f"coalesce(bigint({id_column}), {NULL_ID_SENTINEL}) AS _id",
        f"{null_safe_hash(id_column, *content)} AS _hash",
        *columns,
    )


def to_keyed_struct(df: DataFrame, content: Sequence[str] = ("text",)) -> DataFrame:
    """Select ``ROW_KEY`` and nest the original row in a ``_row`` struct to avoid column name collisions."""
    return select_with_row_key(df, "struct(*) AS _row", content=content)
