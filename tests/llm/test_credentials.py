"""Test secret detection against a Python regex reference. All names, keys and passwords are fake."""

from __future__ import annotations

import random
import re

from logloom.llm.credentials import RULES, find_secrets
from tests.compare import assert_same_rows, collect_rows
from tests.llm.made_up import documents, edge_case_rows, with_conflicting_columns

ACCESS_ID = "AKIA" + "EXAMPLE0" * 2
RANDOM_TOKEN = "madeUp0/" * 5


def brute_force_spans(text: str) -> list[dict]:
    candidates = [
        (match.start(), rule_index, match.end(), rule)
        for rule_index, rule in enumerate(RULES)
        for match in re.finditer(rule.pattern, text, re.ASCII)
        if len(match[rule.value_group]) >= rule.min_value
    ]
    spans = []
    for start, _, end, rule in sorted(candidates):
        is_paired = any(
            0 <= max(other_start - end, start - other_end)
            and not re.search(
                r"\n *\n", text[min(end, other_end) : max(start, other_start)]
            )
            and (rule.part == "secret") != (other.part == "secret")
            for other_start, _, other_end, other in candidates
        )
        is_covered = any(
            other.strong and low <= start and end <= high
            for low, _, high, other in candidates
        )
        if rule.strong or is_paired and not is_covered:
            spans.append({"kind": rule.kind, "start": start, "end": end})
    return spans


def test_reports_weak_matches_only_when_paired(spark):
    cases = {
        "user=alice": [],
        "pwd=tiny!": [],
        RANDOM_TOKEN: [],
        "user=alice at https://db.example.org": [],
        "user=alice\npwd=tiny!": ["login", "passphrase"],
        "user=alice\n \npwd=tiny!": [],
        "user=alice\n[other]\npwd=tiny!": [],
        f"user=alice{' ' * 200}pwd=tiny!": ["login", "passphrase"],
        f"user=alice{' ' * 201}pwd=tiny!": ["login", "passphrase"],
        f"{ACCESS_ID} and {RANDOM_TOKEN}": ["access", "random_token"],
        "host: db.example.org:5432, Password = 'longenough'": ["host", "assign"],
        f"token={'0' * 32}": ["assign", "hex"],
        "token=secret:longenough": [],
    }
    spans_by_id = {
        row.doc_id: row.spans
        for row in find_secrets(documents(spark, enumerate(cases))).collect()
    }
    assert {
        text: [span.kind for span in spans_by_id[doc_id]]
        for doc_id, text in enumerate(cases)
    } == cases


def test_pairs_matches_at_any_distance_within_a_scope(spark):
    # A fake credentials file with a long session token between its two keys.
    prefix = f"[default]\naws_access_key_id = {ACCESS_ID}\naws_session_token = {RANDOM_TOKEN * 20}\n"
    key = f"aws_secret_access_key = {RANDOM_TOKEN}"
    texts = [
        prefix + key,
        prefix + "# note\n" * 5000 + key,
        f"{prefix}[other]\n{key}",
        f"{prefix}\n{key}",
    ]
    actual = find_secrets(documents(spark, enumerate(texts))).collect()
    kinds_after_prefix = {
        row.doc_id: [span.kind for span in row.spans if span.start >= len(prefix)]
        for row in actual
    }
    assert kinds_after_prefix == {
        0: ["passphrase", "random_token"],
        1: ["passphrase", "random_token"],
        2: [],
        3: [],
    }


def test_spans_are_code_point_offsets_of_leftmost_matches(spark):
    rng = random.Random(17)
    fragments = [
        "token=",
        "API_KEY: '",
        "pwd=",
        "user=",
        "host=",
        "https://",
        "AKIA",
        ACCESS_ID,
        RANDOM_TOKEN,
        "0f" * 16,
    ]
    fragments += ["abcd", "𝒳é", " ", " ", " " * 15, "\n", "\n\n", ","]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(50))))
        for doc_id in range(200)
    ]
    rows += [
        rows[1],
        (None, rows[2][1]),
        (3, " ".join(text for _, text in rows[:60])),
        *edge_case_rows(rng),
    ]
    actual = collect_rows(
        find_secrets(with_conflicting_columns(documents(spark, rows)))
    )
    assert_same_rows(
        actual,
        [{"doc_id": row[0], "spans": brute_force_spans(row[1] or "")} for row in rows],
    )
    assert {span["kind"] for row in actual for span in row["spans"]} == {
        rule.kind for rule in RULES
    }


def test_empty_input_returns_no_secrets(spark):
    assert find_secrets(documents(spark, [])).count() == 0
