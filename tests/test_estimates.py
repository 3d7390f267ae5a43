"""Tests that compare sketch estimates with exact results and evaluate models on held-out data."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta
from functools import partial
from math import ceil, cos, pi
from pathlib import Path
from random import Random

import numpy as np
import pytest

from logloom.plans.cdn.audience import (
    merge_daily_summaries,
    estimate_audience_sizes,
    cdn_distinct_clients_approx,
)
from logloom.plans.cdn.latency import cdn_latency_quantiles_approx
from logloom.plans.cdn.models import (
    cdn_stall_predictor,
    cdn_traffic_forecast,
    forecast_day,
)
from logloom.plans.syslog.messages import syslog_template_mining
from logloom.plans.waf.dashboard import waf_top_values_approx
from logloom.plans.waf.models import waf_block_classifier, waf_client_segments
from logloom.statements import build_statement
from logloom.storage.tables import Load
from tests.builders import START, at, cdn_line, cdn_records, syslog_records
from tests.compare import assert_same_rows, collect_rows, run_sql


@pytest.fixture(scope="module")
def requests(sample) -> list[dict]:
    return run_sql(sample, build_statement("ingest_cdn"))


@pytest.fixture(scope="module")
def waf_log(sample) -> list[dict]:
    return run_sql(sample, "SELECT * FROM waf_log")


def test_approx_top_values_are_within_tolerance(spark, sample, waf_log):
    estimates_by_field = defaultdict(list)
    for row in waf_top_values_approx(spark, sample).orderBy("rank").collect():
        estimates_by_field[row.field].append((row.value, row.requests))
    assert len(estimates_by_field) == 5
    for field, estimates in estimates_by_field.items():
        counts = Counter(row[field] for row in waf_log if row[field] is not None)
        tolerance = ceil(counts.total() / 1000)
        assert estimates == sorted(estimates, key=lambda item: (-item[1], item[0]))
        assert all(
            abs(counts[value] - estimate) <= tolerance for value, estimate in estimates
        )
        assert [counts[value] for value, _ in estimates] == [
            count for _, count in counts.most_common(10)
        ]


def test_approx_quantiles_are_within_rank_error_bound(spark, sample, requests):
    latencies = defaultdict(list)
    for row in requests:
        if row["response_time_to_last_byte"] is not None:
            latencies[row["request_host"]].append(row["response_time_to_last_byte"])
    rows = cdn_latency_quantiles_approx(spark, sample).collect()
    assert {row.request_host: row.requests for row in rows} == {
        host: len(values) for host, values in latencies.items()
    }
    for host, n, *estimates in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert (
                sum(value < estimate for value in latencies[host])
                <= (quantile + 0.005) * n + 1
            )
            assert (
                sum(value <= estimate for value in latencies[host])
                >= (quantile - 0.005) * n - 1
            )


def test_distinct_client_counts_are_exact_at_low_cardinality(spark, sample, requests):
    clients_by_host_day = defaultdict(list)
    for row in requests:
        if row["request_host"] and row["client_ip"]:
            clients_by_host_day[row["request_host"], row["timestamp"].date()].append(
                row["client_ip"]
            )
    expected = {
        (host, day, len(clients), len(set(clients)), len(weekly_clients))
        for (host, day), clients in clients_by_host_day.items()
        for weekly_clients in [
            {
                client
                for lag in range(7)
                for client in clients_by_host_day.get((host, day - timedelta(lag)), [])
            }
        ]
    }
    assert set(cdn_distinct_clients_approx(spark, sample).collect()) == expected


def test_high_cardinality_sketches_are_accurate_size_bounded_and_ignore_duplicates(
    spark, warehouse
):
    visits_df = spark.range(9 * 40_000).selectExpr(
        "'h' AS request_host",
        "timestamp_seconds(id div 40000 * 86400) AS timestamp",
        "string(id - id div 40000 * 30000) AS client_ip",
    )
    table = warehouse.table("daily")
    merge_daily_summaries(table, visits_df, Load("first"))
    initial_estimates = (
        estimate_audience_sizes(table.read()).orderBy("event_date").collect()
    )
    for day, row in enumerate(initial_estimates):
        assert row.daily_clients == pytest.approx(40_000, rel=0.05)
        assert row.weekly_clients == pytest.approx(
            40_000 + 10_000 * min(day, 6), rel=0.05
        )
    merge_daily_summaries(
        table, visits_df.repartition(3), Load("the same visits again")
    )
    replayed_estimates = (
        estimate_audience_sizes(table.read()).orderBy("event_date").collect()
    )
    assert [row[3:] for row in replayed_estimates] == [
        row[3:] for row in initial_estimates
    ]
    assert table.read().selectExpr("max(length(clients))").first()[0] < 140_000


def test_block_classifier_outperforms_base_rate(spark, sample, waf_log, warehouse):
    labeled_rows = [row for row in waf_log if row["waf_action"]]
    base_rate = np.mean(
        [
            row["waf_action"] == "BLOCK"
            for row in labeled_rows
            if row["timestamp"] < START
        ]
    )
    rows = collect_rows(waf_block_classifier(spark, sample, warehouse.path))
    blocked = np.array([row["blocked"] for row in rows])
    scores = np.array([row.pop("score") for row in rows])

    def log_loss(predicted) -> float:
        return -np.mean(np.log(np.where(blocked, predicted, 1 - predicted)))

    assert log_loss(scores) < 0.85 * log_loss(base_rate)
    holdout_rows = [
        {
            "request_id": row["request_id"],
            "timestamp": row["timestamp"],
            "blocked": row["waf_action"] == "BLOCK",
        }
        for row in labeled_rows
        if row["timestamp"] >= START
    ]
    assert_same_rows(rows, holdout_rows)
    assert (Path(warehouse.path) / "_models" / "waf_blocks" / "v1").is_dir()


def test_block_classifier_handles_empty_training_set_without_label_leakage(
    spark, landing
):
    rows = [
        {
            "timestamp": at(1),
            "waf_action": "BLOCK",
            "waf_terminatingruleid": "bad",
            "waf_responsecodesent": "403",
        },
        {"timestamp": at(2), "waf_action": "ALLOW"},
    ]
    first, second = waf_block_classifier(spark, landing(waf_log=rows).folder).collect()
    assert 0 < first.score == second.score < 1


def test_stall_predictor_meets_auc_threshold(spark, sample):
    video_requests = [
        row
        for row in run_sql(sample, build_statement("cdn_player_requests"))
        if row["cmcd_object_type"] == "v"
    ]
    video_requests.sort(
        key=lambda row: (row["cmcd_session_id"], row["timestamp"], row["record_id"])
    )
    expected = {
        row["record_id"]: next_row["cmcd_buffer_starvation"] is True
        for row, next_row in zip(video_requests, video_requests[1:])
        if row["cmcd_session_id"] == next_row["cmcd_session_id"]
        and row["timestamp"] >= START
    }
    rows = cdn_stall_predictor(spark, sample).collect()
    assert sorted((row.record_id, row.next_stalled) for row in rows) == sorted(
        expected.items()
    )
    pos_scores, neg_scores = (
        np.array([row.score for row in rows if row.next_stalled is label])
        for label in (True, False)
    )
    assert np.mean(np.sign(pos_scores[:, None] - neg_scores)) / 2 + 0.5 >= 0.75
    assert all(0 <= row.score <= 1 for row in rows)


def test_stall_predictor_handles_empty_training_set(spark, landing):
    lines = [
        cdn_line(second, cmcd_session_id="s", cmcd_object_type="v") for second in (1, 2)
    ]
    (row,) = cdn_stall_predictor(
        spark, landing(cdn_records=cdn_records(*lines)).folder
    ).collect()
    assert 0 <= row.score <= 1


def test_forecast_outperforms_previous_day_and_zero_baselines(spark, data_root):
    folder = str(data_root / "sf0.1")
    hourly_sql = "SELECT pop, time_bucket(INTERVAL 1 HOUR, timestamp) AS bucket, count(*) AS n FROM ({}) GROUP BY ALL"
    hourly_rows = run_sql(folder, hourly_sql.format(build_statement("ingest_cdn")))
    counts = Counter({(row["pop"], row["bucket"]): row["n"] for row in hourly_rows})
    rows = collect_rows(cdn_traffic_forecast(spark, folder))
    assert len(rows) == 24 * len(
        {pop for pop, bucket in counts if pop and bucket < at(86_400)}
    )
    assert all(
        row["actual"] == counts[row["pop"], row["bucket"]] and row["forecast"] >= 0
        for row in rows
    )
    squared_error = sum((row["forecast"] - row["actual"]) ** 2 for row in rows)
    assert squared_error < sum(
        (counts[row["pop"], row["bucket"] - timedelta(1)] - row["actual"]) ** 2
        for row in rows
    )
    assert squared_error < sum(row["actual"] ** 2 for row in rows)


def test_forecast_learns_per_pop_seasonality_without_data_leakage(spark):
    def hourly_volume(hour: int, peak: int) -> int:
        return int(100 + 80 * cos(2 * pi * (hour - peak) / 24))

    peak_hours = {"east": 6, "west": 18}
    training_rows = [
        (pop, at(hour * 3600), hourly_volume(hour, peak))
        for pop, peak in peak_hours.items()
        for hour in range(-24 * 14, 0)
    ]
    holdout_rows = [("east", at(0), 9000), ("new", at(0), 1)]
    hourly_df = spark.createDataFrame(
        training_rows + holdout_rows, "pop string, timestamp timestamp, n int"
    )
    rows = collect_rows(
        forecast_day(hourly_df.selectExpr("*", "explode(sequence(1, n))"), START.date())
    )
    assert len(rows) == 48
    assert all(
        abs(row["forecast"] - hourly_volume(row["bucket"].hour, peak_hours[row["pop"]]))
        < 10
        for row in rows
    )


def test_client_segments_are_compact_and_converged(spark, sample):
    rows = collect_rows(waf_client_segments(spark, sample))
    segments = np.array([row.pop("segment") for row in rows])
    profiles_sql = """
        SELECT client_ip, count(*) AS requests, count(DISTINCT request_path) AS paths,
               count(*) FILTER (waf_action = 'BLOCK') / requests AS block_share,
               count(*) FILTER (request_method = 'GET') / requests AS get_share
        FROM waf_log WHERE client_ip IS NOT NULL GROUP BY client_ip"""
    assert_same_rows(rows, run_sql(sample, profiles_sql))
    features = np.array(
        [
            [
                np.log1p(r["requests"]),
                np.log1p(r["paths"]),
                r["block_share"],
                r["get_share"],
            ]
            for r in rows
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)

    def squared_distances(labels):
        centroids = np.array(
            [features[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        return ((features[:, None] - centroids) ** 2).sum(axis=2)

    def compute_kmeans_cost(initial_centroids) -> float:
        labels = (
            ((features[:, None] - initial_centroids) ** 2).sum(axis=2).argmin(axis=1)
        )
        for _ in range(30):
            labels = squared_distances(labels).argmin(axis=1)
        return squared_distances(labels).min(axis=1).sum()

    rng = np.random.default_rng(0)
    assert set(segments) == set(range(5))
    assert np.mean(squared_distances(segments).argmin(axis=1) == segments) >= 0.95
    best_cost = min(
        compute_kmeans_cost(rng.choice(features, 5, replace=False)) for _ in range(100)
    )
    assert (
        squared_distances(segments)[np.arange(len(rows)), segments].sum()
        <= 1.5 * best_cost
    )


@pytest.mark.parametrize("kinds", [1, 3, 5])
def test_assigns_one_segment_per_distinct_client_profile(spark, landing, kinds):
    clients = [
        (f"{profile}.{i}", profile + 1)
        for profile in range(kinds)
        for i in range(200 if profile == 0 else 2)
    ]
    waf_rows = [
        {"timestamp": at(0), "client_ip": client}
        for client, request_count in clients
        for _ in range(request_count)
    ]
    rows = waf_client_segments(spark, landing(waf_log=waf_rows).folder).collect()
    assert (
        len({(row.requests, row.segment) for row in rows})
        == len({row.segment for row in rows})
        == kinds
    )


def test_template_mining_recovers_known_templates(spark, landing):
    # The usernames and logins in these messages are synthetic test data.
    rng = Random(5)
    random_user = partial(
        rng.choice, ["ada", "bo", "cy", "di", "ed", "flo", "gus", "hal", "ivy", "jo"]
    )
    message_factories = {
        "session opened for <*> by <*>": lambda: f"session opened for {random_user()} by {random_user()}",
        "session closed for <*> by <*>": lambda: f"session closed for {random_user()}  by {random_user()}",
        "<*> logged out": lambda: f"{random_user()} logged out",
        "queued id=<*> from <*>": lambda: f"queued id=a{rng.randrange(999)} from 10.0.0.{rng.randrange(99)}",
    }
    messages = [
        (template, factory())
        for template, factory in message_factories.items()
        for _ in range(100)
    ]
    messages += [("kernel panic now", "kernel panic now"), ("", "")]
    records = syslog_records(
        *(f"Jan 5 01:02:03 h p: {message}" for _, message in messages), "not syslog"
    )
    rows = syslog_template_mining(
        spark, landing(syslog_records=records + records[:9]).folder
    ).collect()
    template_by_record_id = {row.record_id: row.template for row in rows}
    assert len(rows) == len(messages)
    assert [template_by_record_id[f"r{i}"] for i in range(len(messages))] == [
        template for template, _ in messages
    ]
    assert {row.template for row in rows if row.rare} == {"kernel panic now", ""}
    assert {(row.template, row.template_messages) for row in rows} == set(
        Counter(template_by_record_id.values()).items()
    )
