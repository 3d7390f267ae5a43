"""Tests for dashboard views, refresh output, header columns, and feed panels."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from logloom.plans.logs import Logs
from logloom.plans.overview.dashboards import SECTIONS, feed_dashboards_refresh
from logloom.plans.waf.dashboard import (
    DROPDOWN_FIELDS,
    FILTER_FIELDS,
    View,
    waf_actions_over_time,
    waf_host_picker,
    waf_latest_logs,
)
from logloom.plans.waf.headers import (
    build_header_column_names,
    promote_all_headers,
    waf_expand_all_headers,
)
from logloom.plans.waf.saved_views import waf_dashboard_refresh
from logloom.statements import build_statement
from tests.builders import at, key_value_entries
from tests.compare import assert_same_rows, collect_rows, run_sql


def header(row: dict, key: str) -> str | None:
    return next(
        (entry["value"] for entry in row["http_headers"] or [] if entry["key"] == key),
        None,
    )


def group_by_view(rows: list[dict]) -> dict[int, list[dict]]:
    grouped = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.get("rank", 0)):
        grouped[row["view_id"]].append(row)
    return grouped


@pytest.fixture(scope="module")
def selected(sample) -> dict[int, list[dict]]:
    return group_by_view(run_sql(sample, build_statement("waf_filter_rows")))


def test_ad_hoc_view_matches_saved_view_row_count(spark, sample, selected):
    waf_df = Logs(spark, sample).table("waf_log")
    for saved in run_sql(sample, "SELECT * FROM dashboard_views"):
        view = View(
            saved["range_start"],
            saved["range_end"],
            {name: saved[name] for name in FILTER_FIELDS},
        )
        assert view.matching(waf_df).count() == len(selected[saved["view_id"]])


def test_rejects_invalid_view_selections():
    with pytest.raises(ValueError, match="colour"):
        View(selections={"colour": ["red"]})
    with pytest.raises(TypeError):
        View(selections={"host": "a.example"})


def test_panels_are_sorted_and_pickers_ignore_selections(spark, sample):
    blocked_view = View(selections={"waf_action": ["BLOCK"]})
    chart_rows = collect_rows(
        waf_actions_over_time(spark, sample, blocked_view, bucket_seconds=86_400)
    )
    assert [row["bucket"] for row in chart_rows] == [
        at(day * 86_400) for day in range(-5, 2)
    ]
    assert {row["waf_action"] for row in chart_rows} == {"BLOCK"}
    timestamps = [
        row["timestamp"] for row in collect_rows(waf_latest_logs(spark, sample))
    ]
    assert timestamps == sorted(timestamps, reverse=True)
    assert (
        waf_host_picker(spark, sample, blocked_view).collect()
        == waf_host_picker(spark, sample, View()).collect()
    )


def test_refresh_stores_latest_rows_hosts_and_top_values_per_view(
    spark, sample, warehouse, selected
):
    for _ in range(2):
        waf_dashboard_refresh(spark, sample, warehouse.path)
    table_names = ("latest_rows", "hosts", "top_values")
    latest, hosts, top_values = (
        group_by_view(collect_rows(warehouse.table(f"waf_dashboard.{name}").read()))
        for name in table_names
    )
    waf_rows = run_sql(sample, "SELECT * FROM waf_log")

    def recency_key(row: dict) -> tuple:
        return (
            -row["timestamp"].timestamp(),
            row["request_id"] is None,
            row["request_id"],
        )

    for view in run_sql(sample, "SELECT * FROM dashboard_views"):
        view_id = view["view_id"]
        assert (
            list(map(recency_key, latest[view_id]))
            == sorted(map(recency_key, selected[view_id]))[:100]
        )
        in_range = [
            row
            for row in waf_rows
            if view["range_start"] <= row["timestamp"] <= view["range_end"]
        ]
        expected = sorted(
            {header(row, "host") for row in in_range},
            key=lambda host: (host is None, host),
        )
        assert [row["host"] for row in hosts[view_id]] == expected[:100]
        for field in DROPDOWN_FIELDS:
            counts = Counter(row[field] for row in in_range if row[field] is not None)
            expected = sorted(counts.items(), key=lambda item: (-item[1], item[0]))[:10]
            assert [
                (row["value"], row["requests"])
                for row in top_values[view_id]
                if row["field"] == field
            ] == expected


def test_header_column_names_avoid_collisions():
    assert build_header_column_names(
        ["Host", "host", "a-b", "a_b", "", "x"], taken=["Header_X"]
    ) == {
        "Host": "header_host_2",
        "host": "header_host",
        "a-b": "header_a_b",
        "a_b": "header_a_b_2",
        "": "header_",
        "x": "header_x_2",
    }


def test_every_header_becomes_a_column(spark, sample):
    waf_rows = run_sql(sample, "SELECT * FROM waf_log")
    keys = sorted(
        {entry["key"] for row in waf_rows for entry in row["http_headers"] or []}
        - {None}
    )
    expected = [
        {
            **row,
            **{
                name: header(row, key)
                for key, name in build_header_column_names(keys).items()
            },
        }
        for row in waf_rows
    ]
    assert_same_rows(waf_expand_all_headers(spark, sample), expected)


def test_promotes_thousands_of_header_keys_to_columns(landing):
    rows = [
        {
            "timestamp": at(n),
            "http_headers": key_value_entries(("it's", "a"), (f"rare{n}", str(n))),
        }
        for n in range(2500)
    ]
    promoted = promote_all_headers(landing(waf_log=rows).table("waf_log")).toArrow()
    assert promoted["header_it_s"].to_pylist() == ["a"] * 2500
    assert all(
        promoted[f"header_rare{n}"].drop_null().to_pylist() == [str(n)]
        for n in range(2500)
    )


def test_log_panel_shows_only_allowed_fields(spark, landing):
    folder = landing(
        waf_log=[
            {
                "timestamp": at(0),
                "client_ip": "x",
                "http_headers": key_value_entries(("own", "1")),
            }
        ]
    ).folder
    panel_df = waf_latest_logs(
        spark, folder, columns=["client_ip", "absent"], headers=["own"]
    )
    assert collect_rows(panel_df) == [{"client_ip": "x", "header_own": "1"}]


def test_refresh_populates_and_overwrites_all_feed_panels(
    spark, sample, landing, warehouse
):
    panels_df = (
        feed_dashboards_refresh(spark, sample, warehouse.path)
        .select("dashboard", "panel")
        .distinct()
    )
    expected = {
        (section.dashboard, panel.name)
        for section in SECTIONS
        for panel in section.panels
    }
    assert set(panels_df.collect()) == expected
    assert feed_dashboards_refresh(spark, landing().folder, warehouse.path).count() == 0
