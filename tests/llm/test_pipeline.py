"""Test that each pipeline stage is applied to the output of the previous stage."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
from logloom.storage.folders import materialize
from tests.compare import collect_rows
from tests.llm.made_up import (
    CONFLICTING_COLUMN_NAMES,
    DOCUMENTS_SCHEMA,
    documents,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)


def test_each_stage_processes_previous_stage_output(spark, setting):
    setting("spark.sql.codegen.fallback", "false")
    rng = random.Random(21)
    footer = "All rights are reserved by nobody."
    original = random_text(rng, 200)
    clean_rows = [
        (n, f"{random_text(rng, 100)}\n{footer}", "en", "src0" if n < 50 else "src1")
        for n in range(60)
    ]
    injected_rows = [
        (100, original),
        (101, original),
        (102, f"{original} and some more"),
        (103, "too short"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*clean_rows, *injected_rows, *edge_case_rows(rng)])
    )
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == [*DOCUMENTS_SCHEMA.names, *CONFLICTING_COLUMN_NAMES]
        docs_df = materialize(stage(spark, docs_df, ""))
        results[name] = collect_rows(docs_df)
    after_quality, after_line_dedup, after_near_dedup, after_mixing, _ = (
        Counter(row["doc_id"] for row in rows) for rows in results.values()
    )

    assert [n for n in range(104) if after_quality[n]] == [*range(60), 100, 101, 102]
    assert (after_quality - after_line_dedup, after_line_dedup - after_near_dedup) == (
        {101: 1, 9006: 1},
        {102: 1},
    )
    assert [
        row["doc_id"] for row in results["line_dedup"] if footer in row["text"]
    ] == [0]
    assert all(row["n_chars"] == len(row["text"]) for row in results["line_dedup"])
    assert (
        set(after_mixing) <= set(after_near_dedup) and after_mixing != after_near_dedup
    )
    assert (
        Counter(piece["doc_id"] for piece in results["packing"] if piece["start"] == 0)
        == after_mixing
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
