"""Event time parsing at millisecond precision, and truncation to UTC days and time buckets."""

from __future__ import annotations

import re

from logloom.functions.numbers import read_integer, within_uint32
from logloom.functions.sql import literal

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Inclusive bounds of the years 1 to 9999, in epoch milliseconds.
_MIN_EPOCH_MILLIS = -62_135_596_800_000
_MAX_EPOCH_MILLIS = 253_402_300_799_999
_EPOCH_SECONDS = literal(r"^[0-9]+(?:\.[0-9]+)?\z")
_QUOTED_TEXT = re.compile(r"'[^']*'")
_ZONE_LETTERS = re.compile(r"[VzOXxZ]")


def _from_millis(millis: str) -> str:
    return f"timestamp_millis(if({millis} >= {_MIN_EPOCH_MILLIS} AND {millis} <= {_MAX_EPOCH_MILLIS}, {millis}, NULL))"


def read_epoch_millis(text: str) -> str:
    """Parse integer epoch milliseconds as a timestamp."""
    return _from_millis(read_integer(text, "int64"))


def read_epoch_seconds(text: str) -> str:
    """Parse epoch seconds with an optional fraction as a timestamp, truncated to milliseconds."""
    fraction = f"if(contains({text}, '.'), substring_index({text}, '.', -1), '')"
    digits = f"concat(substring_index({text}, '.', 1), rpad({fraction}, 3, '0'))"
    return f"if({text} RLIKE {_EPOCH_SECONDS}, {_from_millis(f'try_cast({digits} AS BIGINT)')}, NULL)"


def _truncate_to_millis(timestamp: str) -> str:
    return _from_millis(f"unix_millis({timestamp})")


def read_datetime(text: str, pattern: str) -> str:
    """Parse a timestamp using a Spark datetime ``pattern``, assuming UTC unless the pattern has a time zone."""
    # Spark's parser is case-insensitive and would otherwise accept 't' for a quoted 'T'.
    case_checks = [
        f"contains({text}, {literal(quoted[1:-1])})"
        for quoted in _QUOTED_TEXT.findall(pattern)
    ]
    if not _ZONE_LETTERS.search(_QUOTED_TEXT.sub("", pattern)):
        text, pattern = f"concat({text}, ' Z')", f"{pattern} X"
    elif pattern.endswith("X"):
        case_checks.append(f"NOT endswith({text}, 'z')")
    timestamp = _truncate_to_millis(f"try_to_timestamp({text}, {literal(pattern)})")
    return (
        f"if({' AND '.join(case_checks)}, {timestamp}, NULL)"
        if case_checks
        else timestamp
    )


def read_datetime_parts(text: str, regex: str) -> str:
    """Parse a UTC timestamp from the capture groups of ``regex``, which must match the entire text.

    The groups must be named ``year``, ``month``, ``day``, ``hour``, ``minute``, ``second`` and,
    optionally, ``fraction``.
    """
    anchored_regex = literal(rf"^(?:{regex})\z")
    fraction = ".${fraction}" if "(?<fraction>" in regex else ""
    iso_template = literal(
        "${year}-${month}-${day}T${hour}:${minute}:${second}" + fraction + "Z"
    )
    timestamp = f"try_cast(regexp_replace({text}, {anchored_regex}, {iso_template}) AS TIMESTAMP)"
    return f"if({text} RLIKE {anchored_regex}, {_truncate_to_millis(timestamp)}, NULL)"


def time_bucket(timestamp: str, seconds: int | str) -> str:
    """Round ``timestamp`` down to the start of its epoch-aligned bucket of width ``seconds``."""
    return f"timestamp_seconds(unix_seconds({timestamp}) - pmod(unix_seconds({timestamp}), {seconds}))"


def epoch_day(timestamp: str) -> str:
    """Return the number of whole UTC days from the epoch to ``timestamp``."""
    return f"CAST(floor(unix_seconds({timestamp}) / {DAY}) AS INT)"


def utc_date(timestamp: str) -> str:
    """Return the calendar date of ``timestamp`` in UTC."""
    return f"date_from_unix_date({epoch_day(timestamp)})"


def ingest_latency(event_time: str, ingest_time: str) -> str:
    """Return ingest time minus event time, each truncated to seconds; null if clock skew makes it negative."""
    return within_uint32(f"(unix_seconds({ingest_time}) - unix_seconds({event_time}))")
