"""Parsing rules for BSD-style syslog lines: ``Month day H:MM:SS [<n.n> ]host program[[pid]]: message``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logloom.functions.sql import let, literal

MONTHS = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)

# LINE_PATTERN has one capture group for each of FIELDS. Month names may be full or three-letter abbreviations.
FIELDS = ("timestamp", "hostname", "program", "processid", "message")
MONTH_PATTERN = "|".join(f"{month[:3]}(?:{month[3:]})?" for month in MONTHS)
LINE_PATTERN = (
    rf"((?:{MONTH_PATTERN})\s+(?:0[1-9]|[12]\d|3[01]|[1-9])\s+(?:2[0-3]|[01]?\d):[0-5]\d:(?:[0-5]?\d|60)(?:[:.,]\d+)?)"
    r" (?:<\d+.\d+> )?([a-zA-Z0-9._-]+) ([\w./%-]+)(?:\[([1-9]\d*)\])?: ([^\r\n]*)"
)

# A leading <priority> tag is facility * 8 + severity, with 24 facilities.
PRIORITY_PATTERN = r"^<(\d{1,3})>"
MAX_PRIORITY = 191
NUM_SEVERITIES = 8

# Delimits the capture groups so the regex runs only once per line. Only the last group can contain it.
_FIELD_SEPARATOR = "¦"


def _fields(text: str) -> str:
    replacement = literal(
        "".join(f"{_FIELD_SEPARATOR}${group}" for group in range(1, len(FIELDS) + 1))
    )
    # A non-matching line falls through to the empty alternative, which leaves all groups empty.
    groups = f"regexp_replace({text}, {literal(f'^(?:{LINE_PATTERN}|)(?s:.*)')}, {replacement})"
    values = {name: f"_groups[{index}]" for index, name in enumerate(FIELDS, start=1)}
    values["processid"] = f"if({values['processid']} = '', NULL, {values['processid']})"
    fields = ", ".join(f"{value} AS {name}" for name, value in values.items())
    parts = f"split({groups}, '{_FIELD_SEPARATOR}', {len(FIELDS) + 1})"
    return let("_groups", parts, f"if(_groups[1] != '', struct({fields}), NULL)")


def syslog_rule(text: str) -> Column:
    """Parse a syslog line into five string fields, or null if it does not match. Later lines are ignored."""
    return F.expr(_fields(text))


def prioritized_syslog_rule(text: str) -> Column:
    """Like ``syslog_rule``, but parse a required leading priority tag into ``facility`` and ``severity``."""
    tag_pattern = literal(PRIORITY_PATTERN)
    priority = f"try_cast(regexp_extract({text}, {tag_pattern}, 1) AS INT)"
    fields = ", ".join(
        [
            f"int({priority} div {NUM_SEVERITIES}) AS facility",
            f"pmod({priority}, {NUM_SEVERITIES}) AS severity",
            *(f"_line.{name} AS {name}" for name in FIELDS),
        ]
    )
    line = _fields(f"regexp_replace({text}, {tag_pattern}, '')")
    return F.expr(
        let(
            "_line",
            line,
            f"if({priority} <= {MAX_PRIORITY} AND _line IS NOT NULL, struct({fields}), NULL)",
        )
    )
