"""Concurrently loaded feeds write from their cached rows without reparsing. The logs are synthetic."""

from __future__ import annotations

import json
from contextlib import contextmanager

from logloom.feeds import FEEDS
from logloom.plans.ingest import loading
from logloom.streaming.bucket import start_bucket_ingest
from tests.builders import ROUTES, envelope, epoch_millis
from tests.compare import plan_of


def test_bucket_ingest_does_not_reparse_feeds_on_write(
    landing, warehouse, tmp_path, monkeypatch
):
    plans, original_split = [], loading.told_apart

    @contextmanager
    def split_spy(df):
        with original_split(df) as parsed:
            plans.extend(map(plan_of, (parsed.accepted, parsed.rejected)))
            yield parsed

    monkeypatch.setattr(loading, "told_apart", split_spy)
    (tmp_path / "bucket/deliveries/feed=waf").mkdir(parents=True)
    (tmp_path / "bucket/deliveries/feed=waf/a").write_text(
        envelope(json.dumps({"timestamp": epoch_millis(0)}), "{}")
    )
    start_bucket_ingest(
        str(tmp_path / "bucket"), landing(feed_routes=ROUTES), warehouse
    ).awaitTermination()
    assert [warehouse.table(name).read().count() for name in ("waf", "quarantine")] == [
        1,
        1,
    ]
    assert ["Generate" in plan.partition("InMemoryTableScan")[0] for plan in plans] == [
        False
    ] * 2 * len(FEEDS)
