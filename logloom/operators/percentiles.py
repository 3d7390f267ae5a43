"""Exact percentiles for arbitrarily large groups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from logloom.functions.sql import identifiers
from logloom.operators.frames import summarize, with_columns

# An order-preserving logarithmic bucket with a relative width of 0.1%. The log of any positive double is above -746.
_LOG_BUCKET_SQL = (
    "coalesce(floor(signum(_value) * (ln(abs(double(_value))) + 746) * 1000), 0)"
)


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    percentiles: Mapping[str, int],
    weight: str = "1",
) -> DataFrame:
    """Return each group's non-null count ``n`` and, for each percentile p, the value at rank ceil(n * p / 100).

    Uses the nearest-rank method, without interpolation. Null is a valid grouping key, and groups with only
    null values are omitted. Each row counts ``weight`` times.

    Spark's exact ``percentile`` holds a whole group in one task's memory. This implementation counts
    each distinct value, sums the counts into narrow buckets, and sorts only the buckets that contain a
    target rank.
    """
    target_ranks = {
        name: f"(n * {percentile} + 99) div 100"
        for name, percentile in percentiles.items()
    }
    group_by = [f"struct({identifiers(keys)}) AS _group", f"{value} AS _value"]
    value_counts = with_columns(
        summarize(df, group_by, _rows=f"sum(if({value} IS NULL, 0, {weight}))"),
        _band=_LOG_BUCKET_SQL,
    )

    buckets = with_columns(
        summarize(value_counts, ["_group", "_band"], _inside="sum(_rows)"),
        n="sum(_inside) OVER (PARTITION BY _group)",
        _below="sum(_inside) OVER (PARTITION BY _group ORDER BY _band) - _inside",
    )
    target_buckets = buckets.filter(
        " OR ".join(
            f"{rank} - _below BETWEEN 1 AND _inside" for rank in target_ranks.values()
        )
    )
    ranked = with_columns(
        value_counts.join(target_buckets, ["_group", "_band"]),
        _reached="_below + sum(_rows) OVER (PARTITION BY _group, _band ORDER BY _value)",
    )
    percentile_exprs = {
        name: f"min(if(_reached >= {rank}, _value, NULL))"
        for name, rank in target_ranks.items()
    }
    return summarize(ranked, ["_group", "n"], **percentile_exprs).selectExpr(
        "_group.*", "n", *percentiles
    )
