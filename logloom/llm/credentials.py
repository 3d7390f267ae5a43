"""Detect secrets in text, including multi-part credentials.

A username, short password or hostname is harmless on its own and far too common to report. These weak
candidates are reported only when a complementary part appears in the same scope.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from logloom.functions.sql import let, literal, literals
from logloom.llm.corpus import ROW_KEY, select_with_row_key
from logloom.operators.frames import summarize, with_columns
from logloom.storage.folders import materialize


@dataclass(frozen=True)
class SecretRule:
    """Detection rule whose candidates are the leftmost non-overlapping matches of a Java regex.

    ``part`` is ``identifier``, ``secret`` or ``endpoint``. A match whose ``value_group`` has fewer than
    ``min_value`` characters is dropped, but still consumes the matched text.
    """

    kind: str
    part: str
    pattern: str
    strong: bool = False
    value_group: int = 0
    min_value: int = 1


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_BASE64 = "[A-Za-z0-9+/_-]"

RULES = (
    SecretRule(
        "assign",
        "secret",
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        True,
        2,
        8,
    ),
    SecretRule("access", "identifier", "AKIA[A-Z0-9]{12,}", strong=True),
    SecretRule("hex", "secret", "[0-9a-f]{32,}", strong=True),
    SecretRule(
        "login",
        "identifier",
        rf"(?i)(?:user(?:_?name|_?id)?|login|account|client_?id|key_?id){_ASSIGNMENT_PATTERN}[\w.@-]{{2,}}",
    ),
    SecretRule(
        "passphrase",
        "secret",
        rf"""(?i)(?:pass(?:word|wd|phrase)?|pwd|secret|access_?key){_ASSIGNMENT_PATTERN}[^\s"',;]{{4,}}""",
    ),
    SecretRule(
        "random_token",
        "secret",
        rf"(?<!{_BASE64})(?={_BASE64}{{20}})(?={_BASE64}*?[a-z])(?={_BASE64}*?[A-Z])(?={_BASE64}*?\d){_BASE64}+=*",
    ),
    SecretRule(
        "url",
        "endpoint",
        r"""(?:https?|s?ftp|ssh|amqps?|mysql|postgres(?:ql)?|mongodb|rediss?|s3)://[^\s"'<>]+""",
    ),
    SecretRule(
        "host",
        "endpoint",
        rf"(?i)(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}[\w-]++(?!://)(?:\.[\w-]++)*+(?::\d+)?",
    ),
)

# A blank line or a section header ends a scope.
_SCOPE_END_RULE = SecretRule(
    "scope_end", "none", r"\n[\x20\t\r]*+(?=\n|\[[^\]\n]*+\]\r?\n)"
)


def find_secrets(
    documents: DataFrame, rules: Sequence[SecretRule] = RULES
) -> DataFrame:
    """Return ``doc_id`` and the detected ``spans`` (``kind``, ``start``, exclusive ``end``) for each input row.

    Offsets are in code points, and spans are sorted by start, then by rule order. Strong candidates are always
    reported. A weak candidate requires a complementary part in its scope, which ends at a blank line or section
    header: a secret requires an identifier or endpoint, and vice versa. Overlapping candidates do not confirm
    each other, and a weak candidate contained in a strong one is dropped.

    Null and empty texts have no spans. Ids may be null or duplicated, and duplicate rows each get the same spans.
    Long texts are scanned in full. Extra columns are ignored, and empty input returns no rows.
    """
    candidates = materialize(
        _extract_candidates(select_with_row_key(documents, "text"), rules)
    )
    confirmed = (
        candidates.filter("strong")
        .select(*ROW_KEY, "start", "rule", "end")
        .union(_confirm_weak_candidates(candidates))
    )
    findings = summarize(
        confirmed, ROW_KEY, found="sort_array(collect_list(struct(start, rule, end)))"
    )
    kind = f"array({literals(rule.kind for rule in rules)})[span.rule]"
    spans = f"transform(found, span -> struct({kind} AS kind, span.start AS start, span.end AS end))"
    return (
        select_with_row_key(documents, "doc_id")
        .join(findings, ROW_KEY, "left")
        .selectExpr("doc_id", f"coalesce({spans}, array()) AS spans")
    )


def _rule_matches_expr(rule: SecretRule, rule_index: int) -> str:
    """Return a SQL expression for a rule's matches in ``text``, with the length of each match and its preceding gap."""
    pattern = literal(rule.pattern)
    values = (
        f"regexp_extract_all(text, {pattern}, {rule.value_group})"
        if rule.value_group
        else "hits"
    )
    match_structs = f"""transform(hits, (hit, n) -> struct({rule_index} AS rule, n, length(gaps[n]) AS gap,
        length(hit) AS length, length(vals[n]) >= {rule.min_value} AS counts))"""
    match_structs = let(
        "gaps", f"split(text, {pattern})", let("vals", values, match_structs)
    )
    return let(
        "hits",
        f"regexp_extract_all(text, {pattern}, 0)",
        f"IF(size(hits) > 0, {match_structs}, array())",
    )


def _extract_candidates(texts: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Return one row per candidate, deriving offsets from cumulative lengths since Spark's regex matches lack them."""
    matches = f"concat({', '.join(_rule_matches_expr(rule, rule_index) for rule_index, rule in enumerate(rules))})"
    matches_with_scope_ends = let(
        "matches",
        matches,
        f"IF(size(matches) > 0, concat(matches, {_rule_matches_expr(_SCOPE_END_RULE, len(rules))}), matches)",
    )
    match_rows = texts.selectExpr(
        *ROW_KEY, f"inline({matches_with_scope_ends})"
    ).distinct()
    match_rows = with_columns(
        match_rows,
        end="sum(gap + length) OVER (PARTITION BY _id, _hash, rule ORDER BY n)",
    )
    match_rows = with_columns(
        match_rows.filter("counts"),
        start="end - length",
        scope=f"count_if(rule = {len(rules)}) OVER (PARTITION BY _id, _hash ORDER BY end - length)",
    )
    return match_rows.filter(f"rule < {len(rules)}").selectExpr(
        *ROW_KEY,
        "scope",
        "rule",
        "start",
        "end",
        f"array({literals(rule.part for rule in rules)})[rule] AS part",
        f"array({literals(rule.strong for rule in rules)})[rule] AS strong",
    )


def _confirm_weak_candidates(candidates: DataFrame) -> DataFrame:
    """Return the weak candidates to report, using window functions to avoid a self-join.

    To find a non-overlapping complement, it is enough to check the earliest-ending and latest-starting ones.
    """

    def has_disjoint_match(condition: str) -> str:
        scope_window = "OVER (PARTITION BY _id, _hash, scope)"
        return f"min(IF({condition}, end, NULL)) {scope_window} <= start OR max(IF({condition}, start, NULL)) {scope_window} >= end"

    is_secret = "part = 'secret'"
    flagged = with_columns(
        candidates,
        completed=f"IF({is_secret}, {has_disjoint_match(f'NOT {is_secret}')}, {has_disjoint_match(is_secret)})",
        covered="max(IF(strong, end, -1)) OVER (PARTITION BY _id, _hash, scope ORDER BY start) >= end",
    )
    return flagged.filter("NOT strong AND completed AND NOT covered").select(
        *ROW_KEY, "start", "rule", "end"
    )
