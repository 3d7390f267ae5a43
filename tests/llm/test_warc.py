"""Test WARC write/read round trips. All pages and file corruption are synthetic."""

from __future__ import annotations

import gzip
import io
import random
from collections import Counter
from datetime import datetime

import pytest

from logloom.llm.warc import index_pages, read_archives, write_archives
from logloom.llm.warc_format import digest, encode_record, read_records
from tests.compare import collect_rows
from tests.llm.made_up import random_text, with_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"
CAPTURED_AT = datetime(2024, 3, 1)

LONG_PAGE = random_text(random.Random(20), 100_000)
WARC_LIKE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"

# (page_id, url, html, refers_to), where refers_to is the original page's ID for a revisit, or False for a response.
CASES = [
    (5, "https://example.org/a", "<p>same</p>", 2),
    (2, "https://example.org/b c\r\nX: é", "<p>same</p>", False),
    (None, None, "<p>same</p>", 2),
    (3, "https://example.org/null", None, False),
    (4, "https://example.org/empty", "", 3),
    (6, "https://example.org/long", LONG_PAGE, False),
    (6, "https://example.org/framed", WARC_LIKE_PAYLOAD, False),
    (7, "https://example.org/twice", "twice", False),
    (7, "https://example.org/twice", "twice", 7),
]


def test_round_trip_preserves_pages_and_deduplicates_payloads(spark, tmp_path):
    output_dir = tmp_path / "new archives"
    pages_df = with_conflicting_columns(
        spark.createDataFrame([case[:3] for case in CASES], PAGES_SCHEMA)
    )
    files = collect_rows(
        write_archives(pages_df, str(output_dir), CAPTURED_AT, file_bytes=1000)
    )
    assert sorted(file["bytes"] for file in files) == sorted(
        path.stat().st_size for path in output_dir.iterdir()
    )
    assert len(files) > 1 and sum(file["records"] for file in files) == len(CASES)
    assert all(
        gzip.decompress(path.read_bytes()).startswith(b"WARC/1.1\r\n")
        for path in output_dir.iterdir()
    )

    records_df = read_archives(spark, str(output_dir))
    responses = [
        row["payload"].decode()
        for row in collect_rows(records_df.filter("record_type = 'response'"))
    ]
    assert sorted(responses) == sorted({html or "" for _, _, html, _ in CASES})
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "problem",
    )
    assert Counter(
        map(tuple, index_pages(records_df).select(*columns).collect())
    ) == Counter(
        (
            page_id,
            len(payload),
            digest(payload)[5:],
            "revisit" if refers_to else "response",
            refers_to or None,
            None,
        )
        for page_id, _, html, refers_to in CASES
        for payload in [(html or "").encode()]
    )
    unmatched_df = index_pages(records_df.filter("record_type = 'revisit'"))
    assert {row.problem for row in unmatched_df.collect()} == {"no_response"}
    with pytest.raises(FileExistsError):
        write_archives(pages_df, str(output_dir), CAPTURED_AT)


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = spark.createDataFrame([case[:3] for case in CASES], PAGES_SCHEMA)
    write_archives(pages_df, str(tmp_path), CAPTURED_AT, min_revisit_bytes=6)
    assert (
        read_archives(spark, str(tmp_path)).filter("record_type = 'revisit'").count()
        == 2
    )


def test_empty_input_writes_no_records(spark, tmp_path):
    assert (
        write_archives(
            spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path), CAPTURED_AT
        ).count()
        == 0
    )
    assert index_pages(read_archives(spark, str(tmp_path))).count() == 0


def test_empty_payload_digest_matches_known_value():
    assert digest(b"") == "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


def test_reader_reports_corrupt_records_and_continues():
    valid_record = encode_record({"WARC-Type": "resource"}, b"some content", 6)
    members = [
        (
            gzip.compress(gzip.decompress(valid_record).replace(b"some", b"same")),
            "bad_block_digest",
        ),
        (
            gzip.compress(gzip.decompress(valid_record).replace(b"some ", b"")),
            "bad_length",
        ),
        (
            encode_record(
                {"WARC-Payload-Digest": digest(b"other")}, b"some content", 6
            ),
            "bad_payload_digest",
        ),
        (gzip.compress(b"plain text"), "not_warc"),
        (valid_record[:30] + b"\xff" * 20 + valid_record[50:], "bad_gzip"),
        (valid_record, None),
        (encode_record({}, bytes(10**6), 6), "too_large"),
        (valid_record, None),
        (valid_record[:-9], "truncated"),
    ]
    records = read_records(
        io.BytesIO(b"".join(member for member, _ in members)), max_record_bytes=10**5
    )
    assert [(record.compressed_bytes, record.problem) for record in records] == [
        (len(member), problem) for member, problem in members
    ]
