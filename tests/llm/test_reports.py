"""Test job-specific output columns against Python references, using edge-case rows and a 10 MB document.

All texts, pages and credentials are synthetic.
"""

from __future__ import annotations

import base64
import gzip
import random
import re
from hashlib import sha1, sha256
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from logloom.llm import jobs
from logloom.llm.corpus import read_table
from logloom.llm.fingerprints import fingerprint_documents
from logloom.session import run_concurrently
from tests.compare import assert_same_rows, collect_rows
from tests.llm.made_up import documents, edge_case_rows, random_text
from tests.llm.test_near_duplicates import brute_force_components
from tests.llm.test_repeats import brute_force_repeats

# Maps each secret type to (regex, capture group to measure, minimum length of that group).
SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(61)
    passage = random_text(rng, 60)
    duplicate_text = random_text(rng, 30)
    secrets = f"𝒳 Token: '{'ab12' * 8}' passwd=short AKIA{'X' * 11} AKIA{'X' * 12} {'0' * 31} APIKEY = not-a-real-key"
    base_rows = [
        (1, f"{passage} é {passage}"),
        (2, passage),
        (2**63 - 1, duplicate_text),
        (None, duplicate_text),
        (3, secrets),
    ]
    return [row[:2] for row in (*base_rows, *edge_case_rows(rng))]


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory) -> str:
    return write_input_tables(spark, rows, tmp_path_factory.mktemp("corpus"))


def write_input_tables(spark, rows: list[tuple], folder) -> str:
    docs_df = documents(spark, rows)
    docs_df.write.parquet(f"{folder}/documents.parquet")
    docs_df.selectExpr(
        "doc_id AS page_id", "source AS url", "text AS html"
    ).write.parquet(f"{folder}/pages.parquet")
    return str(folder)


def test_repeated_passage_report_matches_reference(spark, rows, folder):
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_bytes": row["n_bytes"],
            "n_removed": sum(span["end"] - span["start"] for span in row["removed"]),
            "n_spans": len(row["removed"]),
            "kept_sha256": sha256(row["kept"]).hexdigest(),
        }
        for row in brute_force_repeats(rows, 200)
    ]
    assert_same_rows(jobs.repeated_passage_report(spark, folder), expected)


def test_near_duplicate_report_matches_reference(spark, rows, folder):
    assert_same_rows(
        jobs.near_duplicate_report(spark, folder), brute_force_components(rows)
    )


def test_packing_report_matches_reference(spark, rows, folder):
    tokenizer = Tokenizer.from_file(jobs.default_tokenizer_file())
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        pieces = {
            start: ids[start : start + 2048] for start in range(0, len(ids), 2048)
        }
        expected += [
            {
                "doc_id": doc_id,
                "start": start,
                "length": len(piece),
                "ids_crc32": crc32(piece),
                "doc_tokens": len(ids),
            }
            for start, piece in pieces.items()
        ]
    assert_same_rows(
        jobs.packing_report(spark, folder).drop("sequence_id", "offset"), expected
    )


def test_secret_report_matches_reference(spark, rows, folder):
    def build_expected_row(doc_id: int | None, text: str | None) -> dict:
        spans = sorted(
            (match.start(), pattern_index, secret_type, match.end())
            for pattern_index, (secret_type, (pattern, group, min_length)) in enumerate(
                SECRET_PATTERNS.items()
            )
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        )
        serialized_spans = ",".join(
            f"{secret_type}:{start}:{end}" for start, _, secret_type, end in spans
        )
        counts = {
            f"n_{secret_type}": sum(span[2] == secret_type for span in spans)
            for secret_type in SECRET_PATTERNS
        }
        return {
            "doc_id": doc_id,
            **counts,
            "base_sha256": sha256(serialized_spans.encode()).hexdigest(),
        }

    assert_same_rows(
        jobs.secret_report(spark, folder).drop("spans"),
        [build_expected_row(*row) for row in rows],
    )


def test_archives_are_readable_with_standard_gzip(spark, rows, folder, tmp_path):
    index_df = jobs.archived_page_index(spark, folder, str(tmp_path))
    records = []
    for path in tmp_path.glob("*.warc.gz"):
        with gzip.open(path) as archive:
            while archive.readline() == b"WARC/1.1\r\n":
                headers = dict(
                    line.decode().rstrip().split(": ", 1)
                    for line in iter(archive.readline, b"\r\n")
                )
                records.append(
                    (
                        headers,
                        archive.read(int(headers["Content-Length"])).partition(
                            b"\r\n\r\n"
                        )[2],
                    )
                )
                assert archive.read(4) == b"\r\n\r\n"

    expected, first_id_by_payload = [], {}
    for page_id, html in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        payload = (html or "").encode()
        dedup_fields = {
            "record_type": "revisit" if payload in first_id_by_payload else "response",
            "refers_to": first_id_by_payload.get(payload),
        }
        digest = base64.b32encode(sha1(payload).digest()).decode()
        expected.append(
            {
                "page_id": page_id,
                "payload_bytes": len(payload),
                "payload_digest": digest,
                **dedup_fields,
            }
        )
        first_id_by_payload.setdefault(payload, page_id)
    assert_same_rows(index_df.drop("url", "problem"), expected)
    assert sorted(
        payload for headers, payload in records if headers["WARC-Type"] == "response"
    ) == sorted(first_id_by_payload)
    assert len(records) == len(rows)


def test_jobs_process_10mb_document_without_truncation(spark, tmp_path):
    words = np.random.default_rng(62).integers(
        ord("g"), ord("z"), (1000, 125, 80), np.uint8
    )
    words[:, :, -1], words[:, -1, -1] = ord(" "), ord("\n")
    suffix = f"{random_text(random.Random(63), 60)} token=not-a-real-token"
    large_text = words.tobytes().decode() + suffix
    folder = write_input_tables(spark, [(1, suffix), (2, large_text)], tmp_path)

    def make_large_doc_query(job, expr: str):
        return (
            lambda: job(spark, folder)
            .withColumnRenamed("page_id", "doc_id")
            .filter("doc_id = 2")
            .selectExpr(expr)
        )

    expected = {
        make_large_doc_query(jobs.repeated_passage_report, "n_removed"): len(
            suffix.encode()
        ),
        make_large_doc_query(jobs.archived_page_index, "payload_bytes"): len(
            large_text.encode()
        ),
        make_large_doc_query(jobs.line_deduplicated_texts, "removed_lines"): [1000],
        make_large_doc_query(jobs.quality_report, "n_words"): 125_061,
        make_large_doc_query(jobs.near_duplicate_report, "n_shingles"): 125_057,
        make_large_doc_query(
            jobs.packing_report,
            "sum(length) = max(doc_tokens) AND max(doc_tokens) > 125061",
        ): True,
        make_large_doc_query(
            jobs.secret_report, "spans"
        ): f"assign:{len(large_text) - 22}:{len(large_text)}",
        make_large_doc_query(jobs.training_mixture, "count(*)"): 1,
    }
    assert [df.collect()[0][0] for df in run_concurrently(spark, expected)] == list(
        expected.values()
    )
    docs_df = read_table(spark, folder, "documents").union(
        documents(spark, [(3, large_text[:-1])])
    )
    assert (
        len(
            {row["fingerprint"] for row in collect_rows(fingerprint_documents(docs_df))}
        )
        == 3
    )
