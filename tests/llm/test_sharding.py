"""Test that each document is assigned exactly one slot and shard sizes stay within tolerance under data skew."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from zlib import crc32

import pyarrow.parquet
import pytest

from logloom.llm.jobs import shard_report
from logloom.llm.sharding import shard_documents, write_shards
from tests.compare import assert_same_rows, plan_of, collect_rows
from tests.llm.made_up import (
    documents,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)


def record_size(text: str | None) -> int:
    return len((text or "").encode()) + 16


def assert_balanced_and_contiguous(
    rows: list[dict], sizes: list[int], n_shards: int
) -> float:
    """Assert that shard sizes are balanced and slots are contiguous, then return the size tolerance."""
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    target_size = sum(sizes) / n_shards
    for row, size in zip(rows, sizes):
        shard_sizes[row["shard"]] += size
        slots_by_shard[row["shard"]].append(row["slot"])
    tolerance = max(0.01 * target_size, *sizes)
    assert set(shard_sizes) <= set(range(n_shards)) and all(
        abs(shard_sizes[n] - target_size) <= tolerance for n in range(n_shards)
    )
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return tolerance


def test_splits_hot_keys_and_colocates_other_duplicates(spark):
    rng = random.Random(51)
    texts = [random_text(rng, rng.randint(0, 30)) for _ in range(2500)]
    docs_df = documents(
        spark, enumerate([*texts, *texts[:500] * 3, *[random_text(rng, 20)] * 2000])
    )
    sharded_df = shard_documents(docs_df, 7, bytes_per_task=20_000)
    rows = collect_rows(sharded_df.selectExpr("*", "spark_partition_id() AS task"))
    tolerance = assert_balanced_and_contiguous(
        rows, [record_size(row["text"]) for row in rows], 7
    )
    shards_by_text = defaultdict(list)
    for row in rows:
        shards_by_text[row["text"]].append(row["shard"])
    assert all(
        len(set(shards)) == 1
        for text, shards in shards_by_text.items()
        if len(shards) * record_size(text) <= tolerance
    )
    assert max(Counter(row["task"] for row in rows).values()) < len(rows) / 4
    assert_same_rows(
        shard_documents(docs_df.repartition(5, "n_chars"), 7, bytes_per_task=20_000),
        sharded_df,
    )


def test_balances_identical_rows_across_shards(spark):
    rows = collect_rows(
        shard_documents(
            documents(spark, [(None, None)] * 3000 + [(n, str(n)) for n in range(900)]),
            5,
        )
    )
    assert len(rows) == 3900
    assert_balanced_and_contiguous(rows, [record_size(row["text"]) for row in rows], 5)


def test_write_preserves_edge_case_rows_and_10mb_document(spark, tmp_path):
    rng = random.Random(52)
    docs_df = with_conflicting_columns(
        documents(spark, [*edge_case_rows(rng), (1, "long text " * 10**6)])
    )
    write_shards(
        shard_documents(docs_df.selectExpr("*", "'old' AS Shard", "'old' AS slot"), 3),
        str(tmp_path / "shards"),
    )
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(written_df.drop("shard", "slot"), docs_df)
    rows = collect_rows(written_df)
    assert_balanced_and_contiguous(rows, [record_size(row["text"]) for row in rows], 3)


def test_shard_report_on_sample_data(spark, sample):
    report_df = shard_report(spark, sample)
    assert not any(
        operator in plan_of(report_df)
        for operator in ("Python", "Arrow", "ExistingRDD", "NestedLoop")
    )
    rows = collect_rows(report_df)
    assert_balanced_and_contiguous(rows, [row["size"] for row in rows], 40)
    source_data = pyarrow.parquet.read_table(
        f"{sample}/documents.parquet", columns=["doc_id", "text"]
    ).to_pydict()
    expected = [
        (doc_id, record_size(text), crc32((text or "").encode()), "bytes", None)
        for doc_id, text in zip(*source_data.values())
    ]
    columns = ("doc_id", "size", "text_crc32", "law", "grown_shard")
    assert sorted(tuple(row[name] for name in columns) for row in rows) == sorted(
        expected
    )


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert shard_documents(documents(spark, []), 4).collect() == []
    with pytest.raises(ValueError, match="at least one shard"):
        shard_documents(documents(spark, []), 0)
