"""Tests for reading log files: record positions, codecs and corruption. All file content is synthetic."""

from __future__ import annotations

import bz2
import gzip
import json

import pyarrow as pa
import pytest

from logloom.feeds.cdn import CDN
from logloom.feeds.normalize import normalize
from logloom.sources.files import LogFolder, delimited_records, json_records
from logloom.sources.records import TEXT_COLUMN
from logloom.storage.folders import materialize
from tests.builders import cdn_line
from tests.compare import plan_of


@pytest.fixture
def landed(spark, tmp_path):
    """Return a function that writes the named files and returns their folder and file inspection results."""

    def write_files(contents: dict[str, str | bytes | None]):
        for name, content in contents.items():
            (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
            if content is not None:
                (tmp_path / name).write_bytes(
                    content.encode() if isinstance(content, str) else content
                )
        folder = LogFolder(spark, str(tmp_path))
        return folder, materialize(
            folder.inspect(
                spark.createDataFrame(pa.table({"file_path": list(contents)}))
            )
        )

    return write_files


def read_payload_pieces(folder: LogFolder, files_df) -> list:
    with folder.lines(files_df) as lines_df:
        df = json_records(lines_df, "files").frame
        return sorted(
            df.selectExpr(
                "file_path", "piece_pos", TEXT_COLUMN, "spark_partition_id() AS task"
            ).collect()
        )


def reference_payload_pieces(content: str) -> list[str]:
    try:
        is_object = isinstance(json.loads(content), dict)
    except ValueError:
        is_object = False
    return [
        piece
        for part in ([content] if is_object else content.split("\n"))
        if (piece := part.strip(" \t\r\n"))
    ]


def test_regular_files_use_native_scan_without_shuffling_lines(landed):
    folder, files_df = landed(
        {
            "a.log": "{}",
            "day=1/b [1]*.json": "{}",
            "c.gz": gzip.compress(b"{}"),
            "empty": "",
        }
    )
    with folder.lines(files_df) as lines_df:
        plan = plan_of(delimited_records(lines_df, "files").frame)
        assert lines_df.count() == 3
    assert "FileScan text" in plan and "MapInArrow" not in plan
    assert "Exchange hash" not in plan.partition("BroadcastExchange")[0]


def test_detects_codec_from_magic_bytes_not_extension(landed):
    content = b'\xef\xbb\xbf{"n":0}\r\n\n{"n":1}\n'
    payloads = {
        "plain": content,
        "gzip": gzip.compress(content[:9]) + gzip.compress(content[9:]),
    }
    payloads |= {
        "bz2": bz2.compress(content),
        **{codec: pa.compress(content, codec, True) for codec in ("zstd", "lz4")},
    }
    suffixes = (".log", ".gz", ".GZ", ".bz2", ".zst", ".lz4", ":1")
    contents = {
        codec + suffix: data for codec, data in payloads.items() for suffix in suffixes
    }
    expected = [(name, n, f'{{"n":{n}}}') for name in sorted(contents) for n in (0, 1)]
    assert [row[:3] for row in read_payload_pieces(*landed(contents))] == expected


def test_corrupt_files_yield_no_partial_output(landed):
    content = "".join(f'{{"n":{n * 7919}}}\n' for n in range(200_000)).encode()
    valid_gzip = gzip.compress(content)
    folder, files_df = landed(
        {
            "cut.gz": valid_gzip[:-3],
            "header.gz": gzip.compress(b"")[:10],
            "checksum.log": valid_gzip[:-8] + bytes(8),
            "cut.zst": pa.compress(content, "zstd", True)[:-9],
            "garbled.zst": b"\x28\xb5\x2f\xfd" + b"\xff" * 50,
            "garbled.bz2": b"BZh9" + bytes(50),
            "garbled.lz4": b"\x04\x22\x4d\x18" + bytes(50),
            "vanished.log": None,
            "sound.log": "{}",
        }
    )
    problems = {row.file_path: row.problem for row in files_df.collect()}
    assert (problems.pop("sound.log"), problems.pop("vanished.log")) == (
        None,
        "vanished",
    )
    assert len(problems) == 7 and all(
        problem.startswith("damaged") for problem in problems.values()
    )
    assert [row.file_path for row in read_payload_pieces(folder, files_df)] == [
        "sound.log"
    ]


def test_payload_splitting_matches_python_reference(landed, setting):
    setting("spark.sql.files.maxPartitionBytes", "16")
    setting("spark.sql.files.openCostInBytes", "1")
    payloads = [
        '\n {\r\n "a": "}\\"",\r\n\r\n "b": [\r\n ],\n "c": {}\n}\n\n',
        '{"a": {"b": 1}\n, "c"\n: 2}',
        '{"a": 1},\n{"a": 2},\n{"a": 3}',
        '{\n"a": 1\n}\n{\n"a": 2\n}',
        '{"a":\n{"b": 1}',
        "[\n{}\n]",
        '{"a": 1}\r{"a": 2}\n \t\n7',
        " \n",
    ]
    contents = {
        f"{prefix}{n}.json": payload
        for n, payload in enumerate(payloads)
        for prefix in ("", "_")
    }
    expected = [
        (name, *piece)
        for name in sorted(contents)
        for piece in enumerate(reference_payload_pieces(contents[name]))
    ]
    folder, files_df = landed(contents)
    assert [row[:3] for row in read_payload_pieces(folder, files_df)] == expected
    with folder.lines(files_df) as lines_df:
        assert {
            row.file_path.strip("_.json")
            for row in lines_df.filter("may_be_one_object").collect()
        } == {"0", "1", "4"}


def test_large_file_is_split_across_partitions_and_preserves_positions(landed, setting):
    setting("spark.sql.files.maxPartitionBytes", "997")
    lines = [json.dumps({"n": "é" * (n % 40)}, ensure_ascii=False) for n in range(300)]
    pretty = json.dumps({"list": [{"n": n} for n in range(300)]}, indent=1)
    content = "".join(line + ("\n", "\r\n \n")[n % 2] for n, line in enumerate(lines))
    rows = read_payload_pieces(*landed({"lines.log": content, "pretty.json": pretty}))
    expected_lines = [("lines.log", *line) for line in enumerate(lines)]
    assert [row[:3] for row in rows] == [*expected_lines, ("pretty.json", 0, pretty)]
    assert len({row.task for row in rows}) > 5


@pytest.mark.parametrize(
    ("first_bytes", "between"), [(2**20 + 9, []), (2**20 - 1, []), (20, ["cut off"])]
)
def test_json_lines_are_split_across_partitions_regardless_of_first_lines(
    landed, setting, first_bytes, between
):
    setting("spark.sql.files.maxPartitionBytes", str(2**17))
    events = [
        json.dumps({"n": "x" * (size - 9)}) for size in (first_bytes, *[2**15] * 40)
    ]
    lines = [line for event in events for line in (event, *between)]
    pretty = json.dumps({"list": list(map(json.loads, events))}, indent=1)
    contents = {
        ".hidden": "\n".join(lines),
        "lines.log": "\n".join(lines),
        "pretty.gz": gzip.compress(pretty.encode()),
    }
    rows = read_payload_pieces(*landed(contents))
    expected_lines = [
        (name, *line) for name in (".hidden", "lines.log") for line in enumerate(lines)
    ]
    assert [row[:3] for row in rows] == [*expected_lines, ("pretty.gz", 0, pretty)]
    assert len({row.task for row in rows if row.file_path == "lines.log"}) > 3


def test_line_numbers_are_preserved_across_partitions(landed, setting):
    setting("spark.sql.files.maxPartitionBytes", "1999")
    input_lines = [
        "{" + "é" * (number % 40) + "\t" if number % 7 else ""
        for number in range(1, 300)
    ]
    folder, files_df = landed({"large.tsv": "\n".join(input_lines)})
    with folder.lines(files_df) as lines_df:
        rows = (
            delimited_records(lines_df, "files")
            .frame.orderBy("record_id")
            .select("piece_pos", TEXT_COLUMN)
            .collect()
        )
    assert rows == [(number, line) for number, line in enumerate(input_lines) if line]


def test_reads_cdn_lines_from_files(landed):
    folder, files_df = landed(
        {"a.tsv": f"#Version: 1.0\n{cdn_line(1, pop='X')}\r\n{cdn_line(2, pop='Y')}\n"}
    )
    with folder.lines(files_df) as lines_df:
        rows = normalize(
            delimited_records(lines_df, "files"), CDN.only(["pop"])
        ).collect()
    assert [row.pop for row in rows] == ["X", "Y"] and rows[0].record_id < rows[
        1
    ].record_id
