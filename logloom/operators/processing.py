"""Applies a parsing rule to base64-encoded records, isolating failures per record."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame

from logloom.functions.encoding import ascii_text, from_base64, to_base64
from logloom.functions.json import compact_json
from logloom.operators.frames import evaluate_once, with_columns

OK = "Ok"
FAILED = "ProcessingFailed"

# Takes the name of the decoded text column and returns a struct of parsed fields, or null for a malformed record.
Rule = Callable[[str], Column]


def process_records(
    records: DataFrame, rule: Rule, decode: Callable[[str], str] = ascii_text
) -> DataFrame:
    """Parse each record's ``data`` with ``rule``, adding a ``result`` status and the extracted fields.

    On success, ``data`` is replaced with those fields as base64-encoded JSON. On failure it is left
    unchanged so that the record can be reprocessed. Pass ``decode_utf8`` as ``decode`` for Unicode records.
    """
    decoded = evaluate_once(records, "_octets", from_base64("data"))
    decoded = evaluate_once(decoded, "_decoded", decode("_octets"))
    parsed = evaluate_once(
        decoded.withColumn("_found", rule("_decoded")),
        "_fields",
        "if(_decoded IS NULL, NULL, _found)",
    )
    processed = with_columns(
        parsed,
        result=f"if(_fields IS NULL, '{FAILED}', '{OK}')",
        data=f"if(_fields IS NULL, data, {to_base64(compact_json('_fields'))})",
    )
    return processed.selectExpr(
        *(name for name in records.columns if name != "data"),
        "result",
        "data",
        "_fields.*",
    )
