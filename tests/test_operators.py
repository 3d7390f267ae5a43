"""Compare operators with brute-force results on skewed data, where one hot key holds most of the rows."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from random import Random

import pytest

from logloom.operators.flatten import flatten_json
from logloom.operators.frames import MetricsCollector
from logloom.operators.graph import connected_components, shortest_hop_counts
from logloom.operators.lookup import (
    MAX_BROADCAST_BYTES_KEY,
    lookup_join,
    range_join,
    salted_join,
)
from logloom.operators.ordered import as_of_join, max_running_sum, with_previous_row
from logloom.operators.percentiles import exact_percentiles
from logloom.operators.ranking import top_values, top_values_approx
from tests.builders import at
from tests.compare import assert_same_rows, collect_rows

SKEWED_KEYS = ["hot"] * 5 + ["a", "b", None]


@pytest.mark.parametrize("instants", [40, 1])
def test_previous_row_across_slices(spark, instants):
    rng = Random(1)
    rows = [
        (rng.choice(SKEWED_KEYS), at(rng.randrange(instants) * 30), row_id)
        for row_id in range(300)
    ]
    df = spark.createDataFrame(rows, "key string, timestamp timestamp, id int")
    expected, last_id_by_key = {}, {}
    for key, _, row_id in sorted(rows, key=lambda row: row[1:]):
        expected[row_id], last_id_by_key[key] = last_id_by_key.get(key), row_id
    result_df = with_previous_row(df, ["key"], ["timestamp", "id"], slices=20)
    assert sorted(result_df.select("id", "previous.id").collect()) == sorted(
        expected.items()
    )


def test_max_running_sum_across_slices(spark):
    rng = Random(2)
    rows = [
        (
            rng.choice(SKEWED_KEYS),
            at(rng.randrange(200) * 7),
            rng.choice([1, 1, -1, -2, 2]),
        )
        for _ in range(500)
    ]
    expected = []
    for key in set(SKEWED_KEYS):
        key_rows = [row for row in rows if row[0] == key]
        running_sums = {
            time: sum(delta for _, row_time, delta in key_rows if row_time <= time)
            for _, time, _ in key_rows
        }
        peak = max(running_sums.values())
        expected.append(
            {
                "key": key,
                "peak": peak,
                "peak_at": min(
                    time for time in running_sums if running_sums[time] == peak
                ),
            }
        )
    assert_same_rows(
        max_running_sum(
            spark.createDataFrame(rows, "key string, at timestamp, change int"), ["key"]
        ),
        expected,
    )


def test_as_of_join(spark):
    rng = Random(3)
    events = [
        (rng.choice(SKEWED_KEYS), at(rng.randrange(100) * 5), event_id)
        for event_id in range(200)
    ]
    states = {(rng.choice(SKEWED_KEYS), at(rng.randrange(50) * 10)) for _ in range(40)}

    def get_latest_state_time(key, time):
        candidates = [
            state_time
            for state_key, state_time in states
            if state_key == key and 0 <= (time - state_time).total_seconds() <= 30
        ]
        return max(candidates, default=None) if key else None

    joined_df = as_of_join(
        spark.createDataFrame(events, "key string, timestamp timestamp, id int"),
        spark.createDataFrame(list(states), "key string, timestamp timestamp"),
        ["key"],
        30,
    )
    expected = [
        {"id": event_id, "timestamp": get_latest_state_time(key, time)}
        for key, time, event_id in events
    ]
    assert_same_rows(joined_df.select("id", "latest.timestamp"), expected)


def test_exact_percentiles(spark):
    rng = Random(4)
    samplers = [
        lambda: rng.gauss(0, 1e-9),
        lambda: rng.gauss(30, 0.01),
        lambda: -1e300,
        lambda: 0.0,
        lambda: None,
    ]
    rows = [
        (rng.choice(SKEWED_KEYS), rng.choice(samplers)(), rng.randrange(1, 4))
        for _ in range(2000)
    ]
    percents = {f"p{percent}": percent for percent in (1, 30, 50, 95, 100)}
    expected = []
    for key in set(SKEWED_KEYS):
        values = sorted(
            v
            for k, value, weight in rows
            if k == key and value is not None
            for v in [value] * weight
        )
        percentiles = {
            name: values[-(-len(values) * percent // 100) - 1]
            for name, percent in percents.items()
        }
        expected.append({"key": key, "n": len(values), **percentiles})
    df = spark.createDataFrame(
        [*rows, ("empty", None, 1)], "key string, value double, weight int"
    )
    percentiles = collect_rows(
        exact_percentiles(df, ["key"], "value", percents, "weight")
    )
    assert sorted(percentiles, key=str) == sorted(expected, key=str)


@pytest.mark.parametrize(
    "limit, join", [("1000000", "BroadcastHashJoin"), ("0", "SortMergeJoin")]
)
def test_lookup_results_match_with_and_without_broadcast(spark, setting, limit, join):
    setting(MAX_BROADCAST_BYTES_KEY, limit)
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    numbers = [0, 9, 10, 16_383, 16_384, 70_000, 70_001, 2**32 - 1, None] + [10] * 50
    ranges = [(10, 70_000, "wide"), (0, 0, "first"), (2**32 - 2, 2**32 - 1, "last")]
    facts_df = spark.createDataFrame([(number,) for number in numbers], "n bigint")
    lookup_df = spark.createDataFrame(ranges, "low bigint, high bigint, name string")

    joined_df = range_join(facts_df, "n", lookup_df, "low", "high")
    expected_names = [
        next(
            (name for low, high, name in ranges if n is not None and low <= n <= high),
            None,
        )
        for n in numbers
    ]
    assert Counter(map(tuple, joined_df.collect())) == Counter(
        zip(numbers, expected_names)
    )
    assert join in joined_df._jdf.queryExecution().executedPlan().toString()
    keys_df = lookup_df.selectExpr("low AS n")
    assert [
        lookup_join(facts_df, keys_df, ["n"], how).count()
        for how in ("inner", "left_semi", "left_anti")
    ] == [52, 52, 7]


def test_salted_join_distributes_key_skewed_on_both_sides(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.enabled", "false")
    setting("spark.sql.shuffle.partitions", "24")
    left, right = (
        spark.range(900).selectExpr("if(id % 3 = 0, 0, id) AS key", f"id AS {name}")
        for name in "ab"
    )
    pairs = (
        salted_join(left, right, ["key"], both_sides=True)
        .selectExpr("a", "b", "spark_partition_id()")
        .collect()
    )
    assert len(pairs) == len({(a, b) for a, b, _ in pairs}) == 300 * 300 + 600
    assert (
        max(Counter(partition_id for _, _, partition_id in pairs).values())
        < len(pairs) / 6
    )


def test_connected_components_with_long_chain_star_and_isolated_nodes(spark):
    expected = [
        [f"c{n:03}" for n in range(200)],
        ["hub", *(f"s{n}" for n in range(100))],
        ["x", "y"],
    ]
    edges = [
        *zip(expected[0], expected[0][1:]),
        *(("hub", spoke) for spoke in expected[1]),
        ("x", "y"),
        ("y", "x"),
    ]
    components = defaultdict(list)
    for row in connected_components(
        spark.createDataFrame([*edges, ("z", "z"), ("z", None)], "a string, b string")
    ).collect():
        components[row.component].append(row.node)
    assert sorted(map(sorted, components.values())) == sorted(map(sorted, expected))
    assert all(component in members for component, members in components.items())


def test_shortest_hop_counts_with_cycles_and_unreachable_nodes(spark):
    pairs = ["/a", "ab", "bc", "ca", "/b", "cc", "cd", "xy", "d/"]
    edges = [
        *(("big", *pair) for pair in pairs),
        ("small", "/", "a"),
        ("rootless", "a", "b"),
    ]
    hops_df = shortest_hop_counts(
        spark.createDataFrame(edges, "graph string, source string, target string"), "/"
    )
    assert {
        (graph, node): hops for graph, node, hops in hops_df.collect() if node != "/"
    } == {
        **{
            ("big", node): hops
            for node, hops in {"a": 1, "b": 1, "c": 2, "d": 3}.items()
        },
        ("small", "a"): 1,
    }


def test_flatten_json(spark):
    nested = {"1": {"2": {"3": {"z": 1, "y": "é"}}}}
    event = {"a": {"b": [1.5, {"c": "2"}, None, []], "e": {}}, "a.e": True, "d": nested}
    df = spark.createDataFrame([(json.dumps(event),), ("{}",)], "text string")
    assert sorted(
        flatten_json(df, "text", [], depth=4).collect(), key=lambda row: row[:2]
    ) == [
        ("a.b[0]", "number", None, 1.5),
        ("a.b[1].c", "string", "2", None),
        ("a.b[2]", "null", None, None),
        ("a.b[3]", "array", "[]", None),
        ("a.e", "boolean", "true", None),
        ("a.e", "object", "{}", None),
        ("d.1.2.3", "object", '{"y":"é","z":1}', None),
    ]
    slash_delimited_df = flatten_json(
        df, "text", [], key_marks=("/", ""), index_marks=("/", "")
    )
    assert "a/b/1/c" in [row.path for row in slash_delimited_df.collect()]


def test_top_values_approx_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(300_000).selectExpr(
        "if(pmod(id, 3) = 0, concat('top', int(log2(id + 1))), string(id)) AS skewed",
        "string(id) AS even",
        "if(id < 5, 'only', NULL) AS sparse",
    )
    approx = defaultdict(list)
    for row in top_values_approx(df, df.columns, 5).orderBy("rank").collect():
        approx[row.field].append((row.value, row.requests))
    exact = top_values(df, ["skewed"], 5).orderBy("rank").collect()
    assert [value for value, _ in approx["skewed"]] == [row.value for row in exact]
    assert all(
        abs(count - row.requests) <= 300
        for (_, count), row in zip(approx["skewed"], exact)
    )
    assert len(approx["even"]) == 5 and approx["sparse"] == [("only", 5)]


def test_metrics_collector_reports_zero_for_empty_input(spark):
    for df in (
        spark.range(0),
        spark.range(9).join(spark.range(9).filter("id > 9").distinct(), "id"),
    ):
        metrics = MetricsCollector()
        metrics.watch(df, rows="1").distinct().collect()
        assert metrics["rows"] == 0
