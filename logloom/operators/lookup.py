"""Skew-resistant joins: lookups by key or numeric range, and salted joins between two logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.sql import identifier
from logloom.operators.frames import summarize, with_columns
from logloom.storage.folders import materialize

# Spark config key and default for the maximum size of a broadcast lookup table, measured as serialized JSON.
MAX_BROADCAST_BYTES_KEY = "spark.logloom.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 256 * 2**20

_RANGE_BIN_SIZE = 2**14


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    condition: str | None = None,
) -> DataFrame:
    """Join possibly skewed facts to a lookup table using the join keys ``on`` and an optional extra ``condition``.

    The lookup table is measured first. If it is small enough, it is broadcast to avoid shuffling the facts.
    Otherwise each hot key is salted in proportion to its share of the fact rows.
    """
    lookup_bytes = lookup.selectExpr(
        "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    ).collect()[0][0]
    can_broadcast = lookup_bytes <= int(
        facts.sparkSession.conf.get(
            MAX_BROADCAST_BYTES_KEY, str(DEFAULT_BROADCAST_BYTES)
        )
    )
    if not can_broadcast:
        facts, lookup = _salt_hot_keys(facts, lookup, on, "_salt")
        on = [*on, "_salt"]
    key_aliases = {name: f"_their_{name}" for name in on}
    lookup = lookup.withColumnsRenamed(key_aliases)
    key_conditions = [
        f"{identifier(name)} = {identifier(key_aliases[name])}" for name in on
    ]
    join_condition = F.expr(
        " AND ".join(
            [*key_conditions, f"({condition})"] if condition else key_conditions
        )
    )
    joined = facts.join(
        F.broadcast(lookup) if can_broadcast else lookup, join_condition, how
    )
    return joined.drop("_salt", *key_aliases.values())


def salted_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], *, both_sides: bool = False
) -> DataFrame:
    """Inner join two large DataFrames, salting keys that are hot on the left, or on either side if ``both_sides``."""
    salt_columns = ["_left_salt", "_right_salt"][: 1 + both_sides]
    left, right = _salt_hot_keys(left, right, on, salt_columns[0])
    if both_sides:
        right, left = _salt_hot_keys(
            right, left, [*on, salt_columns[0]], salt_columns[1]
        )
    return left.join(right, [*on, *salt_columns]).drop(*salt_columns)


def _salt_hot_keys(
    skewed: DataFrame, replicated: DataFrame, on: Sequence[str], salt_column: str
) -> tuple[DataFrame, DataFrame]:
    """Add ``salt_column``, assigning one salt to each row of ``skewed`` and copying ``replicated`` rows per salt.

    A key is hot if it has more rows than the average shuffle partition, so there are fewer hot keys than partitions.
    """
    num_partitions = int(skewed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_counts = summarize(skewed, list(map(identifier, on)), _rows="count(*)")
    salt_counts = key_counts.select(
        *on,
        F.ceil(
            F.col("_rows") * num_partitions / key_counts.agg(F.sum("_rows")).scalar()
        ).alias("_salts"),
    )
    hot_keys = F.broadcast(materialize(salt_counts.filter("_salts > 1")))
    hashed_salt = (
        "if(_salts IS NULL, 0, pmod(xxhash64(spark_partition_id(), *), _salts))"
    )
    exploded_salts = "explode(sequence(0L, coalesce(_salts, 1) - 1))"
    return tuple(
        df.join(hot_keys, list(on), "left").selectExpr(
            *map(identifier, df.columns), f"{salt_expr} AS {salt_column}"
        )
        for df, salt_expr in ((skewed, hashed_salt), (replicated, exploded_salts))
    )


def range_join(
    facts: DataFrame, value: str, ranges: DataFrame, low: str, high: str
) -> DataFrame:
    """Left join each fact to the range from ``low`` to ``high`` (inclusive) that contains its 32-bit ``value``.

    Ranges must not overlap. Each is exploded into the fixed-size bins that it covers, which turns
    the range lookup into an equi-join and adds at most one row per bin to the lookup table.
    """
    bins_expr = f"explode(sequence({low} div {_RANGE_BIN_SIZE}, {high} div {_RANGE_BIN_SIZE})) AS _block"
    joined = lookup_join(
        with_columns(facts, _block=f"{value} div {_RANGE_BIN_SIZE}"),
        ranges.selectExpr("*", bins_expr),
        ["_block"],
        condition=f"{value} >= {low} AND {value} <= {high}",
    )
    return joined.drop("_block", low, high)
