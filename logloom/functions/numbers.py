"""Strict numeric parsing: text that is invalid for the target type becomes null."""

from __future__ import annotations

from logloom.functions.sql import literal

# Integer types a feed can declare, mapped to (Spark type, maximum value if unsigned).
INTEGER_TYPES = {
    "int8": ("TINYINT", None),
    "int32": ("INT", None),
    "int64": ("BIGINT", None),
    "uint8": ("SMALLINT", 2**8 - 1),
    "uint32": ("BIGINT", 2**32 - 1),
    "uint64": ("BIGINT", 2**63 - 1),
}
UINT32_MAX = INTEGER_TYPES["uint32"][1]

_SIGNED_INT_PATTERN = literal(r"^-?[0-9]+\z")
_UNSIGNED_INT_PATTERN = literal(r"^[0-9]+\z")
_DECIMAL_PATTERN = literal(r"^-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z")


def read_integer(text: str, type_name: str) -> str:
    """Parse text as one of ``INTEGER_TYPES``; null for fractional and out-of-range values."""
    spark_type, max_value = INTEGER_TYPES[type_name]
    number = f"try_cast({text} AS {spark_type})"
    if max_value is None:
        return f"if({text} RLIKE {_SIGNED_INT_PATTERN}, {number}, NULL)"
    return f"if({text} RLIKE {_UNSIGNED_INT_PATTERN} AND {number} <= {max_value}, {number}, NULL)"


def read_double(text: str) -> str:
    """Parse a finite double. Unlike a cast, this rejects ``NaN``, ``Infinity`` and ``1d``."""
    number = f"try_cast({text} AS DOUBLE)"
    return f"if({text} RLIKE {_DECIMAL_PATTERN} AND abs({number}) < double('inf'), {number}, NULL)"


def read_boolean(text: str) -> str:
    """Parse ``1`` and ``true`` as true, ``0`` and ``false`` as false, and anything else as null."""
    return f"CASE WHEN {text} IN ('1', 'true') THEN true WHEN {text} IN ('0', 'false') THEN false END"


def within_uint32(number: str) -> str:
    """Return ``number`` if it is in the unsigned 32-bit range, otherwise null."""
    return f"if({number} >= 0 AND {number} <= {UINT32_MAX}, {number}, NULL)"


def seconds_to_millis(seconds: str) -> str:
    """Convert seconds to integer milliseconds, using decimals because 1.001 * 1000 < 1001 with doubles."""
    millis = f"CAST(CAST({seconds} AS DECIMAL(22, 15)) * 1000 AS BIGINT)"
    return (
        f"if({seconds} >= 0 AND {seconds} < {(UINT32_MAX + 1) / 1000}D, {millis}, NULL)"
    )


def random_tag(*keys: str) -> str:
    """Generate an unsigned 32-bit integer string: a deterministic hash of ``keys`` if given, otherwise random."""
    if keys:
        return f"CAST(xxhash64({', '.join(keys)}) & {UINT32_MAX} AS STRING)"
    return f"CAST(floor(rand() * {UINT32_MAX + 1}) AS STRING)"
