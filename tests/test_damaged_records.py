"""Fuzz tests comparing the parsers with Python's standard library on generated and randomly corrupted records."""

from __future__ import annotations

import csv
import json
import re
from random import Random

from logloom.feeds.declaration import CatchAll, Feed, Field
from logloom.feeds.normalize import normalize
from logloom.sources import http
from tests.builders import ROUTES, http_batch, cdn_records, key_value_entries
from tests.compare import collect_rows

TYPES = {
    "s": "string",
    "n": "int32",
    "d": "double",
    "l": "array<string>",
    "m": "map<string,string>",
}
FEED = Feed(
    "damaged",
    [
        Field("t", "epoch_millis", primary=True),
        *(Field(name, type_name) for name, type_name in TYPES.items()),
        *(
            Field(f"inner_{name}", type_name, f"/inner/{name}")
            for name, type_name in TYPES.items()
        ),
        CatchAll("rest"),
    ],
)
SCALARS = [
    None,
    True,
    7,
    -3,
    2**40,
    2.5,
    "",
    "7",
    "2.5",
    "text",
    "[1]",
    '{"s":1}',
    'é"\\\n',
]


def random_json_value(rng: Random, depth: int = 0):
    kind = rng.randrange(4 if depth < 3 else 2)
    if kind == 2:
        return [random_json_value(rng, depth + 1) for _ in range(rng.randrange(3))]
    return random_json_object(rng, depth + 1) if kind == 3 else rng.choice(SCALARS)


def random_json_object(rng: Random, depth: int = 0) -> dict:
    keys = rng.sample(
        [*TYPES, "inner", "S", "other"], rng.randrange(9 if depth < 2 else 3)
    )
    return {key: random_json_value(rng, depth) for key in keys}


def damaged(rng: Random, text: str) -> str:
    pos = rng.randrange(len(text) + 1)
    inserted = text[:pos] + rng.choice('{}[],:"\\0 x') + text[pos:]
    return rng.choice(
        [
            text,
            text,
            text,
            text[:pos],
            text[:pos] + text[pos + 1 :],
            inserted,
            text + text,
        ]
    )


def parse_json_as(text: str, expected_type: type):
    """Parse JSON, returning None if invalid or of another type. Raise KeyError on duplicate keys, which are ambiguous."""

    def reject_duplicate_keys(pairs: list) -> dict:
        if len(dict(pairs)) < len(pairs):
            raise KeyError
        return dict(pairs)

    try:
        value = json.loads(text, object_pairs_hook=reject_duplicate_keys)
    except ValueError:
        return None
    return value if isinstance(value, expected_type) else None


def generate_json_texts(
    make_value, expected_type: type, count: int
) -> dict[str, object]:
    rng, parsed_by_text = Random(6), {}
    while len(parsed_by_text) < count:
        text = damaged(rng, json.dumps(make_value(rng), ensure_ascii=False))
        # Corruption can produce non-canonical numbers, whose string representation is unspecified.
        if not re.search(r"-0|\.50", text):
            try:
                parsed_by_text[text] = parse_json_as(text, expected_type)
            except KeyError:
                continue
    return parsed_by_text


def to_json_text(value, **options) -> str | None:
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False, **options)


def cast_value(value, type_name: str):
    if type_name == "array<string>":
        return (
            [cast_value(element, "string") for element in value]
            if isinstance(value, list)
            else None
        )
    if type_name == "map<string,string>":
        members = sorted(value.items()) if isinstance(value, dict) else None
        return (
            None
            if members is None
            else key_value_entries(
                *((key, cast_value(member, "string")) for key, member in members)
            )
        )
    text = None if isinstance(value, list | dict) else to_json_text(value)
    if text is None or type_name == "string":
        return text
    if type_name == "double":
        return float(text) if re.fullmatch(r"-?(\d+\.?\d*|\.\d+)", text) else None
    return (
        int(text) if re.fullmatch(r"-?\d+", text) and abs(int(text)) < 2**31 else None
    )


def test_json_records_match_stdlib_parser(landing):
    parsed_by_text = generate_json_texts(
        lambda rng: {**random_json_object(rng), "t": 1}, dict, 3000
    )
    records_df = landing(cdn_records=cdn_records(*parsed_by_text)).records("cdn")
    rows = collect_rows(
        normalize(records_df, FEED, keep_rejects=True).selectExpr(
            "* EXCEPT (_reject)", "_reject.reason"
        )
    )
    assert len(rows) == len(parsed_by_text)
    for row, (text, event) in zip(rows, parsed_by_text.items()):
        reason = "bad_json" if event is None else None if "t" in event else "bad_time"
        assert row["reason"] == reason, text
        if reason is None:
            inner = event["inner"] if isinstance(event.get("inner"), dict) else {}
            for name, type_name in TYPES.items():
                assert row[name] == cast_value(event.get(name), type_name), (name, text)
                assert row[f"inner_{name}"] == cast_value(inner.get(name), type_name), (
                    name,
                    text,
                )
            unmapped = {
                key: value
                for key, value in event.items()
                if key not in (*TYPES, "inner", "t")
            }
            assert row["rest"] == to_json_text(unmapped or None, sort_keys=True), text


def test_http_json_arrays_match_stdlib_parser(landing):
    parsed_by_text = generate_json_texts(
        lambda rng: [random_json_value(rng, 1) for _ in range(rng.randrange(4))],
        list,
        2000,
    )
    batches = [
        {**http_batch(batch_id), "body": text}
        for batch_id, text in enumerate(parsed_by_text)
    ]
    events_by_batch = {batch_id: [] for batch_id in range(len(parsed_by_text))}
    for row in http.with_status(
        landing(http_batches=batches, feed_routes=ROUTES).records("gateway")
    ).collect():
        events_by_batch[row.batch_id].append(
            (row.status, row.event if row.event_pos is None else json.loads(row.event))
        )
    for events, (text, elements) in zip(
        events_by_batch.values(), parsed_by_text.items()
    ):
        expected = [
            ("ok" if isinstance(element, dict) else "bad_json", element)
            for element in elements or []
        ]
        assert events == ([("bad_body", text)] if elements is None else expected), text


def test_quoted_tsv_lines_match_stdlib_parser(landing):
    rng = Random(7)

    def random_field() -> str:
        text = "".join(
            rng.choices(["a", '"', "\t", "\\", "$1", " ", "é"], k=rng.randrange(4))
        )
        needs_quotes = "\t" in text or text.startswith('"') or rng.random() < 0.3
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    lines = [
        "\t".join(["1", *(random_field() for _ in range(rng.choice([2, 3, 3, 4])))])
        for _ in range(2000)
    ]
    lines.append('1\t"' + 'a""' * 20_000 + '"\t\t')
    columns = [
        Field("t", "epoch_seconds", 0, primary=True),
        *(Field(f"c{n}", source=n) for n in (1, 2, 3)),
    ]
    records_df = landing(cdn_records=cdn_records(*lines)).records("cdn")
    rows = (
        normalize(records_df, Feed("lines", columns, delimiter="\t", width=4))
        .select("c1", "c2", "c3")
        .collect()
    )
    assert rows == [
        tuple(fields[1:])
        for fields in csv.reader(lines, delimiter="\t")
        if len(fields) == 4
    ]
