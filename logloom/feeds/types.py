"""Column types that a feed can declare, and their conversion from raw input."""

from __future__ import annotations

from logloom.functions import json, numbers, times
from logloom.functions.entries import deduplicate_entries
from logloom.functions.sql import literal

TIME_TYPES = ("epoch_seconds", "epoch_millis", "datetime", "datetime_parts")
FORMATTED_TYPES = ("datetime", "datetime_parts")

# The Spark type the parser returns for each container type; all other types are parsed as strings.
_CONTAINER_TYPES = {
    "array<string>": "array<string>",
    "map<string,string>": "map<string,string>",
    "map<string,double>": "map<string,string>",
    # These keep nested values as JSON strings; the types above read them as null.
    "array<json>": "array<string>",
    "map<string,json>": "map<string,string>",
}
TYPES = (
    "string",
    "json",
    "boolean",
    "double",
    *numbers.INTEGER_TYPES,
    *TIME_TYPES,
    *_CONTAINER_TYPES,
    "array<map<string,string>>",
)

_NESTED_MEMBER = literal(r'"\s*:\s*[\[{]')


def raw_type(type_name: str) -> str:
    """Return the Spark type that ``convert`` expects as input."""
    return _CONTAINER_TYPES.get(type_name, "string")


def convert(raw: str, type_name: str, time_format: str | None = None) -> str:
    """Convert ``raw`` to the declared type, or null if it is invalid. Maps become entries sorted by key."""
    match type_name:
        case "string" | "json" | "array<string>" | "array<json>":
            return raw
        case "boolean":
            return numbers.read_boolean(raw)
        case "double":
            return numbers.read_double(raw)
        case "epoch_seconds":
            return times.read_epoch_seconds(raw)
        case "epoch_millis":
            return times.read_epoch_millis(raw)
        case "datetime":
            return times.read_datetime(raw, time_format)
        case "datetime_parts":
            return times.read_datetime_parts(raw, time_format)
        case "map<string,string>" | "map<string,json>":
            return deduplicate_entries(f"map_entries({raw})")
        case "map<string,double>":
            entry = f"struct(e.key AS key, {numbers.read_double('e.value')} AS value)"
            return deduplicate_entries(f"transform(map_entries({raw}), e -> {entry})")
        case "array<map<string,string>>":
            fast_path = f"if({raw} RLIKE {_NESTED_MEMBER}, NULL, from_json({raw}, '{type_name}'))"
            members = json.scalar_members(
                "from_json(e, 'map<string,string>')", "try_parse_json(e)"
            )
            per_element = (
                f"transform(from_json({raw}, 'array<string>'), e -> {members})"
            )
            return f"if(startswith({raw}, '['), coalesce({fast_path}, {per_element}), NULL)"
    return numbers.read_integer(raw, type_name)
