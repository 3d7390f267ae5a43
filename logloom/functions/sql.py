"""Quoting and escaping of literals and identifiers in SQL expression strings."""

from __future__ import annotations

import re
from collections.abc import Iterable
from datetime import UTC, date, datetime

Scalar = str | int | float | bool | date | datetime | None


def as_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def literal(value: Scalar) -> str:
    """Format ``value`` as a SQL literal. Strings are escaped to prevent SQL injection."""
    match value:
        case None:
            return "NULL"
        case bool() | int():
            return str(value)
        case float():
            return f"{float(value)!r}D"
        case datetime():
            return f"TIMESTAMP '{as_utc(value).isoformat()}'"
        case date():
            return f"DATE '{value.isoformat()}'"
    # Spark substitutes ${name} variables before parsing, even inside quotes.
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def literals(values: Iterable[Scalar]) -> str:
    """Format values as comma-separated literals, for ``IN (...)`` and ``array(...)``."""
    return ", ".join(map(literal, values))


def identifier(name: str) -> str:
    """Quote a column or field name so that dots and hyphens are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def identifiers(names: Iterable[str]) -> str:
    """Format names as comma-separated quoted identifiers."""
    return ", ".join(map(identifier, names))


def may_reference_column(expression: str, name: str) -> bool:
    """Check whether ``expression`` may reference the column ``name``. False positives are possible."""
    return (
        re.search(rf"(?<!\w){re.escape(name)}(?!\w)", expression, re.IGNORECASE)
        is not None
    )


def let(variable: str, value: str, body: str) -> str:
    """Bind ``variable`` to ``value`` within ``body``, so that ``value`` is evaluated only once."""
    return f"transform(array({value}), {variable} -> {body})[0]"
