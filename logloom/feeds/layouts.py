"""Parsers for the two record layouts: JSON objects and delimited lines.

A layout parses each record once into ``DOCUMENT_COLUMN``, which is null for malformed records, and
builds the SQL expressions that extract raw field values from it.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import accumulate

from pyspark.sql import DataFrame

from logloom.feeds.declaration import Field, Source, is_flat_path, parse_json_pointer
from logloom.feeds.types import raw_type
from logloom.functions import json
from logloom.functions.sql import identifier, let, literal
from logloom.operators.frames import evaluate_once
from logloom.sources.records import TEXT_COLUMN

DOCUMENT_COLUMN = "_document"

# Unicode noncharacters used as sentinels for each field's quoted and unquoted parts while unquoting a line.
_QUOTED_PART, _PLAIN_PART = "\ufdd0", "\ufdd1"

_NESTED_VALUE_FILTERS = {
    "string": json.unless_nested,
    "array<string>": json.scalar_elements,
    "map<string,string>": json.scalar_members,
}

Tree = dict[str, "Tree | str"]


class DelimitedLayout:
    """Parses lines with exactly ``width`` fields. Quoted fields may contain the delimiter and doubled quotes."""

    fault = "bad_fields"

    def __init__(self, delimiter: str, width: int) -> None:
        self.delimiter = delimiter
        self.width = width

    def parse(self, df: DataFrame) -> DataFrame:
        """Parse each line into ``DOCUMENT_COLUMN``. Only lines containing a quote take the slower regex path."""
        delimiter_re = (
            self.delimiter if self.delimiter.isalnum() else "\\" + self.delimiter
        )
        split_expr = f"split({TEXT_COLUMN}, {literal(delimiter_re)})"
        # split() finds a single character many times faster than contains() does.
        has_quote = f"""size(split({TEXT_COLUMN}, '"', 2)) = 2"""
        df = evaluate_once(
            df,
            "_fields",
            f"if({has_quote}, {self._unquoted(delimiter_re)}, {split_expr})",
        )
        return evaluate_once(
            df, DOCUMENT_COLUMN, f"if(size(_fields) = {self.width}, _fields, NULL)"
        )

    def _unquoted(self, delimiter_re: str) -> str:
        """Return SQL that splits a line and unquotes its fields. A lambda would be simpler but disables codegen."""
        field_re = literal(
            rf'{delimiter_re}(?:"([^"]*+(?:""[^"]*+)*+)"(?={delimiter_re}|\z)|([^{delimiter_re}]*+))'
        )
        line = f"concat({literal(self.delimiter)}, {TEXT_COLUMN})"
        marked = (
            f"regexp_replace({line}, {field_re}, '{_QUOTED_PART}$1{_PLAIN_PART}$2')"
        )
        unescaped = f"""regexp_replace({marked}, '"(")|{_PLAIN_PART}([^{_QUOTED_PART}]*+)', '$1$2')"""
        return f"split(substr({unescaped}, 2), '{_QUOTED_PART}')"

    def value(self, source: Source, spark_type: str = "string") -> str:
        """Return SQL for the string at a field index. It evaluates to null if the index is out of range."""
        return f"get({DOCUMENT_COLUMN}, {source})"

    fitting = value


class JsonLayout:
    """Parses JSON objects in one streaming pass, using a schema built from the fields' pointers.

    Flattened paths and pointers that a schema cannot express, such as those with an array index, fall back
    to a variant lookup.
    """

    fault = "bad_json"

    def __init__(self, fields: Iterable[Field]) -> None:
        fields = list(fields)
        self._reads_text = any(
            "string" in field.type or "json" in field.type for field in fields
        )
        typed_pointers = [
            (pointer, raw_type(field.type))
            for field in fields
            for pointer in field.sources
            if pointer.startswith("/")
        ]
        self.top_level_keys = [
            key
            for field in fields
            for source in field.sources
            for key in _top_level_keys(source)
        ]
        self._tree: Tree = {}
        self._in_schema = {
            (path, dtype)
            for path, dtype in typed_pointers
            if _add_schema_path(self._tree, parse_json_pointer(path), dtype)
        }
        # Also read top-level members as strings where possible, so rows missing the member skip the variant lookup.
        self._as_text = {
            key
            for key in self.top_level_keys
            if _add_schema_path(self._tree, [key], "string")
        }

    def parse(self, df: DataFrame) -> DataFrame:
        """Parse each JSON record into ``DOCUMENT_COLUMN``."""
        parse_expr = json.parse_object(
            TEXT_COLUMN, _ddl_fields(self._tree), exact_numbers=self._reads_text
        )
        df = evaluate_once(df, "_attempt", parse_expr)
        return evaluate_once(
            df, DOCUMENT_COLUMN, json.get_parsed_object("_attempt", TEXT_COLUMN)
        ).drop("_attempt")

    def value(self, source: Source, spark_type: str = "string") -> str:
        """Return SQL for the value at ``source``. A nested value read as a string yields its JSON text."""
        if (source, spark_type) in self._in_schema:
            return ".".join(
                [DOCUMENT_COLUMN, *map(identifier, parse_json_pointer(source))]
            )
        return f"try_variant_get({self._looked_up(source)}, '$', '{spark_type}')"

    def fitting(self, source: Source, type_name: str) -> str:
        """Return the ``value`` SQL for a declared type, nulling out objects and arrays where a string is expected."""
        spark_type = raw_type(type_name)
        if type_name not in _NESTED_VALUE_FILTERS:
            return self.value(source, spark_type)
        filter_nested = _NESTED_VALUE_FILTERS[type_name]
        if (source, spark_type) in self._in_schema:
            return filter_nested(
                self.value(source, spark_type),
                json.variant_at(TEXT_COLUMN, parse_json_pointer(source)),
            )
        value_expr = f"try_variant_get(_found, '$', '{spark_type}')"
        return let(
            "_found", self._looked_up(source), filter_nested(value_expr, "_found")
        )

    def _looked_up(self, source: str) -> str:
        json_expr = json.quote_numbers(TEXT_COLUMN)
        if is_flat_path(source):
            variant_expr = json.variant_at_flat_path(json_expr, source)
        else:
            variant_expr = json.variant_at(json_expr, parse_json_pointer(source))
        roots = (
            (
                f"{DOCUMENT_COLUMN}.{identifier(key)}"
                if key in self._as_text
                else DOCUMENT_COLUMN
            )
            for key in _top_level_keys(source)
        )
        return f"if({' AND '.join(f'{root} IS NULL' for root in roots)}, NULL, {variant_expr})"


def _top_level_keys(source: str) -> list[str]:
    """Return the top-level keys that may contain the source's value."""
    if is_flat_path(source):
        return [prefix[1:] for prefix in accumulate(json.split_flat_path(source))]
    return parse_json_pointer(source)[:1] if source.startswith("/") else []


def _add_schema_path(tree: Tree, segments: list[str], leaf_type: str) -> bool:
    """Add a path to the schema tree. Return False if it may index an array or conflicts with an existing path."""
    key, rest = segments[0], segments[1:]
    if any(segment.isdigit() for segment in rest) or any(
        key != other and key.lower() == other.lower() for other in tree
    ):
        return False
    node = tree.setdefault(key, {} if rest else leaf_type)
    return (
        isinstance(node, dict) and _add_schema_path(node, rest, leaf_type)
        if rest
        else node == leaf_type
    )


def _ddl_fields(tree: Tree) -> list[str]:
    return [
        f"{identifier(key)}: "
        + (node if isinstance(node, str) else f"struct<{', '.join(_ddl_fields(node))}>")
        for key, node in tree.items()
    ]
