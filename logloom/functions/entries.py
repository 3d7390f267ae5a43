"""Arrays of key-value entries.

Maps are stored as ``array<struct<key, value>>``. Unlike Spark's map type, these arrays can be compared,
grouped and deduplicated, and may contain duplicate keys. The first entry for a key takes precedence.
"""

from __future__ import annotations

from logloom.functions.sql import let, literal

ENTRIES_TYPE = "array<struct<key:string,value:string>>"

# Matches "key: value" pairs in free-text messages, which are rewritten to key=value.
COLON_PAIR_PATTERN = r"([A-Za-z]+):\s*(\S+)"


def lookup_entry(entries: str, key: str) -> str:
    """Return the value of the first entry that matches ``key`` exactly, or null."""
    return f"get({entries}.value, CAST(array_position({entries}.key, {literal(key)}) AS INT) - 1)"


def deduplicate_entries(entries: str) -> str:
    """Keep the first entry for each non-null key, sorted by key."""
    sorted_entries = "sort_array(transform(_all, (e, i) -> struct(e.key AS key, i, e.value AS value)))"
    first_per_key = "filter(_sorted, (e, i) -> e.key IS NOT NULL AND NOT e.key <=> get(_sorted, i - 1).key)"
    deduped = let(
        "_sorted",
        sorted_entries,
        f"transform({first_per_key}, e -> struct(e.key AS key, e.value AS value))",
    )
    has_unique_keys = "size(array_except(_all.key, array(NULL))) = size(_all)"
    return let("_all", entries, f"if({has_unique_keys}, sort_array(_all), {deduped})")


def entries_by_position(maps: str) -> str:
    """Build entries from an array of maps, using each map's first value as the key and its second as the value."""
    pair = "struct(get(map_values(o), 0) AS key, get(map_values(o), 1) AS value)"
    return deduplicate_entries(f"transform({maps}, o -> {pair})")


def extract_key_value_pairs(message: str) -> str:
    """Extract ``key=value`` and ``key: value`` pairs from free text; empty if there are none."""
    # The lookbehind anchors a key to the start of a run of letters, which keeps matching linear on long words.
    colon_pair = literal(f"(?<![A-Za-z]){COLON_PAIR_PATTERN}")
    tokens = (
        f"split(regexp_replace(coalesce({message}, ''), {colon_pair}, '$1=$2'), ' ')"
    )
    pairs = f"filter(transform({tokens}, word -> split(word, '=')), sides -> size(sides) = 2)"
    return deduplicate_entries(
        f"transform({pairs}, sides -> struct(sides[0] AS key, sides[1] AS value))"
    )
