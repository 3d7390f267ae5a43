"""Time-ordered calculations that avoid sorting all rows of a key in a single task.

Each operator processes ordered slices independently, then combines them using one summary row per slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.sql import identifier, identifiers
from logloom.functions.times import MINUTE, time_bucket
from logloom.operators.frames import summarize, with_columns
from logloom.storage.folders import materialize

SLICE_SECONDS = 2 * MINUTE


def with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slices: int | None = None,
) -> DataFrame:
    """Add ``previous``: the key's preceding row as a struct, or null for its first row.

    ``order_by`` must be unique within a key. Rows are range-partitioned into slices of similar size, one per
    shuffle partition unless ``slices`` is set, so even a burst at a single timestamp is split.
    """
    keys_sql = identifiers(keys)
    partitioned = df.repartitionByRange(*([slices] if slices else []), *keys, *order_by)
    # Range boundaries are sampled. Materialize so that both consumers below see the same slices.
    rows = with_columns(
        materialize(with_columns(partitioned, _slice="spark_partition_id()")),
        _order=f"struct({identifiers(order_by)})",
        _row=f"struct({identifiers(name for name in df.columns if name not in keys)})",
    )
    last_rows = summarize(rows, [*keys, "_slice"], _row="max_by(_row, _order)")
    # Copy each slice's last row into the key's next slice, where its null _order sorts first.
    boundary_rows = with_columns(
        last_rows, _slice=f"lead(_slice) OVER (PARTITION BY {keys_sql} ORDER BY _slice)"
    )
    combined = rows.unionByName(
        boundary_rows.filter("_slice IS NOT NULL"), allowMissingColumns=True
    )
    lagged = with_columns(
        combined,
        previous=f"lag(_row) OVER (PARTITION BY {keys_sql}, _slice ORDER BY _order)",
    )
    return lagged.filter("_order IS NOT NULL").drop("_slice", "_order", "_row")


def max_running_sum(
    changes: DataFrame,
    keys: Sequence[str],
    totals: Sequence[str] = (),
    slice_seconds: int = SLICE_SECONDS,
) -> DataFrame:
    """Return the maximum running sum of ``change`` per key as ``peak``, and its earliest ``at`` as ``peak_at``.

    Changes with the same timestamp are applied together. The columns in ``totals`` are summed per key.
    """
    keys_sql = identifiers(keys)
    sum_exprs = {name: f"sum({name})" for name in ("change", *totals)}
    peak_expr = "max(struct(level, -unix_micros(at) AS earliness, at))"

    net_changes = summarize(changes, [*keys, "at"], **sum_exprs)
    net_changes = with_columns(net_changes, _slice=time_bucket("at", slice_seconds))
    running_sums = with_columns(
        net_changes,
        level=f"sum(change) OVER (PARTITION BY {keys_sql}, _slice ORDER BY at)",
    )
    slice_peaks = summarize(
        running_sums, [*keys, "_slice"], _top=peak_expr, **sum_exprs
    )
    offset_expr = f"sum(change) OVER (PARTITION BY {keys_sql} ORDER BY _slice) - change"
    adjusted_peaks = with_columns(
        slice_peaks, level=f"{offset_expr} + _top.level", at="_top.at"
    )
    peaks = summarize(adjusted_peaks, keys, _top=peak_expr, **sum_exprs)
    return peaks.selectExpr(*keys, *totals, "_top.level AS peak", "_top.at AS peak_at")


def as_of_join(
    events: DataFrame, states: DataFrame, keys: Sequence[str], max_age_seconds: int
) -> DataFrame:
    """Add ``latest``: the key's most recent state at or before each event, if within ``max_age_seconds``.

    Both inputs need a ``timestamp``, and states must be unique per key and timestamp. Null keys never match.
    Each state is exploded into the minutes in which it is valid, so events take part only in an equi-join,
    which Spark can split even when many events share a key and timestamp.
    """
    max_age_micros = max_age_seconds * 1_000_000
    minute_micros = MINUTE * 1_000_000
    # Before it expires, a state can only be superseded from its own slice or the next, so copy each one slice back.
    replicated_states = states.selectExpr(
        *keys,
        f"struct({identifiers(name for name in states.columns if name not in keys)}) AS latest",
        "unix_micros(timestamp) AS _since",
        "explode(array(0, 1)) AS _back",
    )
    next_start = f"lead(_since) OVER (PARTITION BY {identifiers(keys)}, _since div {max_age_micros} - _back ORDER BY _since)"
    validity_intervals = with_columns(
        replicated_states, _until=f"least({next_start} - 1, _since + {max_age_micros})"
    ).filter("_back = 0")
    states_by_minute = validity_intervals.selectExpr(
        *(f"{key} AS _state_{key}" for key in keys),
        "latest",
        "_since",
        "_until",
        f"explode(sequence(_since div {minute_micros}, _until div {minute_micros})) AS _minute",
    )
    event_micros = "unix_micros(timestamp)"
    key_conditions = [
        *(f"{key} = _state_{key}" for key in keys),
        f"{event_micros} div {minute_micros} = _minute",
    ]
    join_condition = F.expr(
        " AND ".join(
            [*key_conditions, f"{event_micros} >= _since", f"{event_micros} <= _until"]
        )
    )
    return events.join(states_by_minute, join_condition, "left").selectExpr(
        *map(identifier, events.columns), "latest"
    )
