"""Dashboard filters are pushed down to the scan of the stored WAF table. All requests are synthetic."""

from __future__ import annotations

import re
from hashlib import md5

import pytest

from logloom.feeds.declaration import DeclarationError
from logloom.feeds.waf import WAF
from logloom.plans.ingest.feeds import ingest_waf
from logloom.plans.logs import Logs
from logloom.plans.waf.dashboard import (
    View,
    waf_host_picker,
    waf_latest_logs,
    waf_requests_by_action,
)
from logloom.plans.waf.headers import TooManyHeadersError, waf_expand_all_headers
from logloom.storage.merge import maintain
from tests.builders import at, delivery, key_value_entries, epoch_millis
from tests.compare import plan_of, get_scan_metric


def request(
    seconds: float, client_ip: str = "10.0.0.1", *headers: tuple[str, str]
) -> dict:
    header_entries = [{"name": name, "value": value} for name, value in headers]
    return {
        "timestamp": epoch_millis(seconds),
        "action": "ALLOW",
        "httpRequest": {"clientIp": client_ip, "headers": header_entries},
    }


def test_header_filters_are_pushed_down_without_reading_header_array(
    spark, landing, warehouse, setting
):
    setting("spark.sql.maxMetadataStringLength", "2000")
    header_lists = [
        [("host", "a"), ("host", "b"), ("user-agent", "u"), ("x-amz-cf-id", "i")],
        [("Host", "a")],
        [("host", "b")],
    ]
    logs = landing(
        deliveries=[
            delivery(
                1,
                "waf",
                *(request(0, "10.0.0.1", *headers) for headers in header_lists),
            )
        ]
    )
    assert not {*WAF.promoted} & {
        *ingest_waf(spark, logs.folder, warehouse.path).columns
    }

    view = View(selections={"host": ["a"], "user_agent": ["u"], "x_amz_cf_id": ["i"]})
    panel_df = waf_requests_by_action(spark, warehouse.path, view)
    picker_df = waf_host_picker(spark, warehouse.path, view)
    pushdown_pattern = r"PushedFilters: \[.*EqualTo\(host,a\), EqualTo\(user_agent,u\), EqualTo\(x_amz_cf_id,i\)"
    assert re.search(
        pushdown_pattern, plan_of(panel_df)
    ) and "http_headers" not in plan_of(panel_df) + plan_of(picker_df)
    assert [row.requests for row in panel_df.collect()] == [1]
    assert [row.host for row in picker_df.collect()] == ["a", "b", None]
    assert (
        waf_latest_logs(spark, warehouse.path, view).columns
        == waf_latest_logs(spark, logs.folder).columns
    )


def test_point_lookup_skips_most_row_groups_before_and_after_compaction(
    spark, landing, warehouse, setting
):
    def hash_id(number: int) -> str:
        return md5(str(number).encode()).hexdigest()

    # Use many small row groups without dictionary encoding to mimic large row groups with a high-cardinality column.
    setting("parquet.block.row.count.limit", "100")
    setting("parquet.enable.dictionary", "false")
    deliveries = [
        delivery(n, "waf", request(n, hash_id(n)), request_id=hash_id(-n))
        for n in range(3000)
    ]
    ingest_waf(spark, landing(deliveries=deliveries).folder, warehouse.path)

    def count_scanned_rows(**selections) -> int:
        matched_df = View(selections=selections).matching(
            Logs(spark, warehouse.path).searchable_waf_log()
        )
        assert matched_df.count() == 1
        return get_scan_metric(matched_df, "numOutputRows")

    assert count_scanned_rows(client_ip=[hash_id(7)]) <= 300
    maintain(warehouse.table("waf"))
    assert count_scanned_rows(waf_requestid=[hash_id(-7)]) <= 300
    setting("parquet.filter.bloom.enabled", "false")
    assert count_scanned_rows(waf_requestid=[hash_id(-7)]) >= 2700


@pytest.mark.parametrize(
    "changes", [{"promoted": {"Client_IP": "1"}}, {"indexed": ["headers"]}]
)
def test_promoted_and_indexed_columns_are_validated_against_feed_schema(changes):
    with pytest.raises(DeclarationError):
        WAF.revised(changes)


def test_header_expansion_over_column_limit_raises_instead_of_truncating(
    spark, landing
):
    folder = landing(
        waf_log=[
            {"timestamp": at(0), "http_headers": key_value_entries(*zip("abc", "123"))}
        ]
    ).folder
    assert waf_expand_all_headers(spark, folder, max_columns=3).columns[-3:] == [
        "header_a",
        "header_b",
        "header_c",
    ]
    with pytest.raises(TooManyHeadersError, match="3 header keys"):
        waf_expand_all_headers(spark, folder, max_columns=2)
