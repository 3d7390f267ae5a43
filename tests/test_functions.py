"""Edge case tests for the SQL expression builders. Malformed escapes and truncated JSON are synthetic."""

from __future__ import annotations

import json as pyjson
from datetime import UTC, date, datetime
from random import Random
from urllib.parse import unquote

import pytest

from logloom.feeds.gateway import TIME_PARTS_PATTERN
from logloom.feeds.media import ISO_TIME, ISO_TIME_UTC
from logloom.functions import encoding, json, numbers, times, web
from logloom.functions.entries import (
    entries_by_position,
    lookup_entry,
    extract_key_value_pairs,
)
from logloom.functions.sql import literal
from tests.builders import encoded, key_value_entries
from tests.compare import collect_rows


@pytest.fixture
def check(spark):
    """Return a function asserting that an expression over string column ``x`` maps each input to its expected value."""

    def assert_expression(expression: str, cases: dict) -> None:
        inputs = ", ".join(f"string({literal(text)})" for text in cases)
        df = spark.range(0, 1, 1, 1).selectExpr(f"explode(array({inputs})) AS x")
        assert {
            row["x"]: row["y"]
            for row in collect_rows(df.selectExpr("x", f"{expression} AS y"))
        } == cases

    return assert_expression


def utc_datetime(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=UTC)


def test_literals_are_not_interpreted_as_sql(check):
    texts = [
        "it's",
        "' OR '1'='1",
        "back\\slash\\",
        "\\%\\_\\u0041",
        "${env:HOME}",
        "a\nb",
        ":name ?",
        "--",
        "",
    ]
    check("x", {text: text for text in texts})


@pytest.mark.parametrize(
    "type_name, cases",
    [
        (
            "uint8",
            {
                "255": 255,
                "256": None,
                "-1": None,
                "1.5": None,
                "007": 7,
                " 1": None,
                "1\n": None,
                None: None,
            },
        ),
        ("int8", {"-128": -128, "128": None, "": None}),
        ("uint32", {"4294967295": 2**32 - 1, "4294967296": None}),
        ("uint64", {str(2**63 - 1): 2**63 - 1, str(2**63): None, "٣": None}),
    ],
)
def test_out_of_range_or_malformed_integers_become_null(check, type_name, cases):
    check(numbers.read_integer("x", type_name), cases)


def test_parses_doubles_and_booleans(check):
    check(
        numbers.read_double("x"),
        {"-1.5e2": -150.0, "3": 3.0, "NaN": None, "1d": None, "1e999": None, "": None},
    )
    check(
        numbers.read_boolean("x"),
        {"1": True, "0": False, "true": True, "yes": None, "2": None},
    )


def test_seconds_to_millis_uses_decimal_arithmetic_and_truncates(check):
    cases = {
        "1.001": 1001,
        "0.0019": 1,
        "-0.004": None,
        "4294967.295": 2**32 - 1,
        "4294967.296": None,
        "1e30": None,
    }
    check(numbers.seconds_to_millis("double(x)"), cases)


def test_random_tags(spark):
    df = spark.range(500).selectExpr(
        f"{numbers.random_tag()} AS free", f"{numbers.random_tag('id div 2')} AS keyed"
    )
    unkeyed_tags, keyed_tags = zip(*df.collect())
    assert all(0 <= int(tag) < 2**32 for tag in unkeyed_tags + keyed_tags)
    assert len(set(unkeyed_tags)) > 490 and len(set(keyed_tags)) == 250


def test_parses_epoch_timestamps(check):
    seconds_cases = {
        "86400": utc_datetime(1970, 1, 2),
        "1.5": utc_datetime(1970, 1, 1, 0, 0, 1, 500_000),
        "1e3": None,
        "9" * 14: None,
    }
    check(
        times.read_epoch_seconds("x"),
        {
            **seconds_cases,
            "0.9999999": utc_datetime(1970, 1, 1, 0, 0, 0, 999_000),
            "1.": None,
        },
    )
    check(
        times.read_epoch_millis("x"),
        {"1001": utc_datetime(1970, 1, 1, 0, 0, 1, 1000), "1.5": None, "9" * 18: None},
    )


def test_parses_formatted_timestamps(check):
    invalid = [
        "2023-02-29T00:00:00",
        "2024-03-01T24:00:00",
        "2024-03-01T01:02:60",
        "2024-3-01T01:02:03",
    ]
    malformed = [
        "2024-03-01T01:02:03.",
        "2024-03-01T01:02:03.1234567",
        "2024-03-01 01:02:03",
        " 2024-03-01T01:02:03",
    ]
    cases = {
        "2024-03-01T01:02:03.456789": utc_datetime(2024, 3, 1, 1, 2, 3, 456_000),
        "2024-02-29T01:02:03.4": utc_datetime(2024, 2, 29, 1, 2, 3, 400_000),
        "1969-12-31T23:59:59.9999": utc_datetime(1969, 12, 31, 23, 59, 59, 999_000),
        "2024-03-01T01:02:03": utc_datetime(2024, 3, 1, 1, 2, 3),
        **dict.fromkeys(
            [*invalid, *malformed, "2024-03-01t01:02:03", "0000-01-01T00:00:00"]
        ),
    }
    check(times.read_datetime("x", ISO_TIME), {**cases, "2024-03-01T01:02:03Z": None})
    utc_cases = {f"{text}Z": expected for text, expected in cases.items()}
    check(
        times.read_datetime("x", ISO_TIME_UTC),
        {**utc_cases, "2024-03-01T01:02:03": None},
    )
    check(
        times.read_datetime("x", "dd/MMM/yyyy:HH:mm:ss Z"),
        {"01/Mar/2024:03:00:00 +0200": utc_datetime(2024, 3, 1, 1)},
    )


def test_parses_timestamps_from_capture_groups(check):
    invalid = [
        "2024-03-01T01:02:03Z",
        "2024-02-30T01:02:03.000Z",
        "2024-03-01T01:02:03.456Z\n",
    ]
    cases = {
        "2024-03-01T01:02:03.456Z": utc_datetime(2024, 3, 1, 1, 2, 3, 456_000),
        **dict.fromkeys(invalid),
    }
    check(times.read_datetime_parts("x", TIME_PARTS_PATTERN), cases)


def test_time_bucket_utc_date_and_ingest_latency(check):
    timestamp_expr = "timestamp_millis(bigint(x))"
    check(
        times.time_bucket(timestamp_expr, 300),
        {"299999": utc_datetime(1970, 1, 1), "-1": utc_datetime(1969, 12, 31, 23, 55)},
    )
    check(
        times.utc_date(timestamp_expr),
        {"86399999": date(1970, 1, 1), "-1": date(1969, 12, 31)},
    )
    check(
        times.ingest_latency(timestamp_expr, "timestamp_millis(1100)"),
        {"900": 1, "1900": 0, "61000": None},
    )


def test_percent_decoding_matches_standard_library(check):
    rng = Random(0)
    parts = [
        "%",
        "%2",
        "%25",
        "%41",
        "%zz",
        "+",
        " ",
        "a",
        "é",
        "%C3%A9",
        "%E9",
        "%e5%9c%b0",
        "$1",
        "\\",
    ]
    texts = {"".join(rng.choices(parts, k=rng.randrange(6))) for _ in range(300)}
    check(
        web.percent_decode("x"), {None: None, **{text: unquote(text) for text in texts}}
    )
    check(web.percent_decode("x", 2), {text: unquote(unquote(text)) for text in texts})


def test_url_path(check):
    check(
        web.url_path("x"),
        {"/a b?x=1": "/a b", "https://h:1/a#f?": "/a", "https://h?x=/a": "", "": ""},
    )


def test_parses_header_block(check):
    lines = web.header_lines("x")
    blocks = [
        "host:h:8080%0Aua:x%20y%0A",
        "a:1%0Ab:2",
        ":authority:h%0Abare%0A%0A",
        None,
    ]
    check(
        web.header_names(lines),
        dict(zip(blocks, [["host", "ua"], ["a"], ["", "bare", ""], []])),
    )
    check(
        web.header_values(lines),
        dict(zip(blocks, [["h:8080", "x y"], ["1"], ["h", "", ""], []])),
    )


def test_ipv4_to_number(check):
    invalid = [
        "256.0.0.1",
        "1.2.3",
        "1.2.3.4.5",
        " 1.2.3.4",
        "1.2.3.4\n",
        "::1",
        "0001.2.3.4",
        "",
        None,
    ]
    check(
        web.ipv4_to_number("x"),
        {
            "255.255.255.255": 2**32 - 1,
            "001.02.3.099": 0x01020363,
            **dict.fromkeys(invalid),
        },
    )


def test_reads_headers_by_position_and_keeps_first_occurrence(check):
    headers = entries_by_position("from_json(x, 'array<map<string,string>>')")
    text = '[{"value":"host","name":"a"},{"n":"host","v":"b"},{"n":"Host"},{},{"n":null,"v":"c"},null]'
    check(
        headers,
        {text: key_value_entries(("Host", None), ("host", "a")), "[]": [], None: None},
    )
    check(lookup_entry(headers, "host"), {text: "a", "[]": None, None: None})


def test_extracts_key_value_pairs_from_message(check):
    cases = {
        "done job_id:7 took=3ms state: ok a=b=c": key_value_entries(
            ("job_id", "7"), ("state", "ok"), ("took", "3ms")
        ),
        "see http://x": key_value_entries(("http", "//x")),
        "k=1 k=2  =x e=": key_value_entries(("", "x"), ("e", ""), ("k", "1")),
        "a=1\tb=2 k1:v": [],
        "x" * 200_000 + " last=1": key_value_entries(("last", "1")),
        None: [],
    }
    check(extract_key_value_pairs("x"), cases)


def test_is_object_accepts_only_single_valid_json_object(check):
    valid = [
        "{}",
        ' {"a": [1, {"b": null}]}\r\n',
        '{"a":1,"a":2}',
        '{"error":1,"items":2}',
    ]
    malformed = [
        '{"a":1}{"b":2}',
        '{"a":1},{"b":2}',
        '{"a":1} x',
        '{"a":1}]}',
        '{"a":1}],"x":[2',
        '{"a":',
        "{'a':1}",
    ]
    other_invalid = [
        '{"a":NaN}',
        '{"a":01}',
        '{"a":1,}',
        '{"a":"\t"}',
        "[{}]",
        "null",
        "42",
        "",
        None,
    ]
    check(
        json.is_object("x"),
        {
            **dict.fromkeys(valid, True),
            **dict.fromkeys(malformed + other_invalid, False),
        },
    )


def test_array_elements_preserve_json_types(check):
    cases = {
        '[{"a": 30.0}, "ping", "{}", null, 7, [1]]': [
            '{"a":30.0}',
            '"ping"',
            '"{}"',
            "null",
            "7",
            "[1]",
        ],
        '[{"a":"{"}]': ['{"a":"{"}'],
        " [ ] ": [],
        **dict.fromkeys(["{}", "[1] x", "[1],[2]", "[1", '"[1]"', "", None]),
    }
    check(json.array_elements("x"), cases)


def test_payloads_split_into_objects_or_lines(check):
    pretty = '{\n "a": [\n{"b": 1}\n]\n}'
    cases = {
        f"\n{pretty}\r\n": [pretty],
        '{"a":1}\r\n\r\n \tcut {\n{"a":2}\n': ['{"a":1}', "cut {", '{"a":2}'],
        "{\n}\n{\n}": ["{", "}", "{", "}"],
        " \n\t": [],
    }
    check(json.split_payload("x"), cases)


def test_unknown_members_are_sorted_recursively(check):
    cases = {
        '{"z":1,"known":0,"a":{"y":null,"x":"é"},"n":null}': '{"a":{"x":"é","y":null},"n":null,"z":1}'
    }
    check(json.extract_unknown_members("x", ["known"]), {**cases, '{"known":1}': None})


def test_compact_json_uses_minimal_escaping(check):
    texts = ["".join(map(chr, range(128))), "\\u001F \\\x1f", "é"]
    expected = {
        text: pyjson.dumps({"a": text}, separators=(",", ":"), ensure_ascii=False)
        for text in texts
    }
    check(json.compact_json("struct(x AS a, string(NULL) AS b)"), expected)


def test_base64_round_trip_and_text_decoding(check):
    long_text = "é" * 200
    check(encoding.to_base64("x"), {long_text: encoded(long_text)})
    binary_expr = encoding.from_base64("x")
    check(
        encoding.decode_utf8(binary_expr),
        {encoded(long_text): long_text, encoded(b"\xff"): None, "!!": None, "": ""},
    )
    all_bytes_base64 = encoded(bytes(range(256)))
    check(
        encoding.ascii_text(binary_expr),
        {
            all_bytes_base64: "".join(map(chr, range(128))) * 2,
            encoded("plain"): "plain",
        },
    )
