"""Strict JSON parsing.

Spark's JSON functions stop after the first value and ignore trailing content, so a second object on
the same line would be silently dropped. To detect this, the text is wrapped in an array and followed by
a sentinel. It is exactly one value only if the sentinel is parsed as the second and last element.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from logloom.functions.sql import let, literal, literals

_END_SENTINEL = "_end_of_json_text"
_STRICT_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', "
    "'columnNameOfCorruptRecord', 'error')"
)
WHITESPACE = literal(" \t\r\n")

# From the end of the previous match, skips strings and plain integers up to a number that Spark might reformat.
_NEXT_FRACTION = literal(
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|(?!-0)-?\d++(?![.eE]))*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?=\s*[,\]}])"
)
# A Unicode noncharacter that marks a number while it passes through the parser as a string.
_NUMBER_MARKER = "\ufdd2"
_MARKED_NUMBER = literal(rf'"?{_NUMBER_MARKER}([\d.eE+-]++)"?')

_PATH_SAFE_KEY = re.compile(r"[\w.\[\]-]+")
_ARRAY_INDEX = re.compile(r"\[(?:0|[1-9][0-9]{0,8})\]")


def quote_numbers(text: str, marker: str = "") -> str:
    """Quote the fractional numbers in ``text`` so that Spark does not reformat ``1.10`` as ``1.1``."""
    return f"""regexp_replace({text}, {_NEXT_FRACTION}, '$1"{marker}$2"')"""


def _parse_with_sentinel(
    text: str, prepared_text: str, prefix: str, value_type: str, sentinel: str
) -> str:
    has_prefix = f"startswith({text}, '{prefix}') OR startswith(trim(LEADING {WHITESPACE} FROM {text}), '{prefix}')"
    wrapped = f"""concat('{{"items":[', {prepared_text}, ',{sentinel}]}}')"""
    schema = literal(f"items array<{value_type}>, error string")
    return f"if({has_prefix}, from_json({wrapped}, {schema}, {_STRICT_OPTIONS}), NULL)"


def parse_object(
    text: str, fields: Sequence[str] = (), *, exact_numbers: bool = False
) -> str:
    """Try to parse ``text`` as a single object with the given DDL ``fields``; see ``get_parsed_object``.

    With ``exact_numbers``, numbers parsed as strings keep their original formatting.
    """
    value_type = f"struct<{', '.join([*fields, f'{_END_SENTINEL}: string'])}>"
    return _parse_with_sentinel(
        text,
        quote_numbers(text) if exact_numbers else text,
        "{",
        value_type,
        f'{{"{_END_SENTINEL}":""}}',
    )


def matches_object_schema(parse_result: str) -> str:
    """Check whether a ``parse_object`` result contains exactly one object and no type mismatches."""
    has_sentinel = f"size({parse_result}.items) = 2 AND get({parse_result}.items, 1).{_END_SENTINEL} IS NOT NULL"
    return f"coalesce({parse_result}.error IS NULL AND {has_sentinel}, false)"


def is_object(text: str) -> str:
    """Check whether ``text`` is exactly one well-formed JSON object."""
    expected_items = f"array(named_struct('{_END_SENTINEL}', string(NULL)), named_struct('{_END_SENTINEL}', ''))"
    return f"({parse_object(text)} <=> named_struct('items', {expected_items}, 'error', string(NULL)))"


def get_parsed_object(parse_result: str, text: str) -> str:
    """Return the struct from a ``parse_object`` result, or null if ``text`` is not a single object.

    A type mismatch nulls only the affected field. Spark reports it the same way as a syntax error,
    so only these rare rows are parsed a second time to distinguish the two.
    """
    value = f"get({parse_result}.items, 0)"
    return f"CASE WHEN {matches_object_schema(parse_result)} THEN {value} ELSE if({is_object(text)}, {value}, NULL) END"


def array_elements(text: str) -> str:
    """Return each element as JSON, preserving number formatting; null if ``text`` is not exactly one array."""
    parse_result = _parse_with_sentinel(
        text,
        quote_numbers(text, _NUMBER_MARKER),
        "[",
        "array<string>",
        f'["{_END_SENTINEL}"]',
    )
    is_valid = f"_list.error IS NULL AND size(_list.items) = 2 AND get(_list.items, 1) = array('{_END_SENTINEL}')"
    unmarked = f"if(contains(e, '{_NUMBER_MARKER}'), regexp_replace(e, {_MARKED_NUMBER}, '$1'), e)"
    elements = f"transform(get(_list.items, 0), e -> {unmarked})"
    # Spark strips the quotes from string elements. Restore them unless all elements are known to be objects.
    only_objects = f"""NOT contains({text}, '"{{') AND forall(get(_list.items, 0), e -> startswith(e, '{{'))"""
    requoted = (
        f"zip_with({elements}, try_variant_get(try_parse_json({text}), '$', 'array<variant>'), "
        "(e, typed) -> if(schema_of_variant(typed) = 'STRING', to_json(typed), coalesce(e, 'null')))"
    )
    return let(
        "_list",
        parse_result,
        f"if({is_valid}, if({only_objects}, {elements}, {requoted}), NULL)",
    )


def _trim(text: str) -> str:
    return f"if(startswith({text}, '{{') AND endswith({text}, '}}'), {text}, btrim({text}, {WHITESPACE}))"


def _non_blank_lines(payload: str) -> str:
    """Split a payload into trimmed, non-blank lines."""
    return rf"filter(transform(split({payload}, '\n'), line -> {_trim('line')}), line -> line != '')"


def split_payload(payload: str) -> str:
    """Split a payload into trimmed pieces: the whole payload if it is one object, otherwise its non-blank lines."""
    # A closing brace followed by an opening brace cannot occur inside a single object.
    is_line_delimited = "size(_lines) < 2 OR endswith(get(_lines, 0), '}') AND startswith(get(_lines, 1), '{')"
    unsplit = f"array({_trim(payload)})"
    return let(
        "_lines",
        _non_blank_lines(payload),
        f"if({is_line_delimited}, _lines, if({is_object(payload)}, {unsplit}, _lines))",
    )


def count_unclosed_braces(text: str) -> str:
    """Count opening minus closing braces in ``text``, ignoring those inside strings."""
    without_strings = (
        f"""regexp_replace({text}, {literal(r'"(?:[^"\\]++|\\.)*+"')}, '')"""
    )
    return f"(regexp_count({without_strings}, '[{{]') - regexp_count({without_strings}, '[}}]'))"


def variant_at(text: str, segments: Iterable[str]) -> str:
    """Return the variant at a path of object keys and array indices, or null if the path does not exist."""
    return get_variant_path(f"try_parse_json({text})", segments)


def get_variant_path(variant: str, segments: Iterable[str]) -> str:
    """Like ``variant_at``, for an already parsed variant."""
    for segment in segments:
        member = _get_member(variant, segment)
        may_be_index = re.fullmatch("[0-9]{1,9}", segment)
        variant = (
            f"coalesce(try_variant_get({variant}, '$[{segment}]'), {member})"
            if may_be_index
            else member
        )
    return variant


def _get_member(variant: str, key: str) -> str:
    if _PATH_SAFE_KEY.fullmatch(key):
        return f"""try_variant_get({variant}, '$["{key}"]')"""
    return f"try_variant_get({variant}, '$', 'map<string,variant>')[{literal(key)}]"


def split_flat_path(path: str) -> list[str]:
    """Split a flattened path into segments: ``a.b[1].c`` becomes ``.a``, ``.b``, ``[1]`` and ``.c``."""
    return re.split(r"(?=[.\[])", f".{path}")[1:]


def variant_at_flat_path(text: str, path: str) -> str:
    """Return the variant at the flattened ``path``, or an arbitrary match if the path is ambiguous.

    Keys may themselves contain dots and brackets, so the matches for each path prefix are resolved
    from the matches for every shorter prefix.
    """
    segments = split_flat_path(path)
    expr = f"get(_under{len(segments)}, 0)"
    for end in range(len(segments), 0, -1):
        candidates = []
        for start in range(end):
            subpath = "".join(segments[start:end])
            if subpath.startswith("."):
                candidates.append(
                    f"transform(_under{start}, _node -> {_get_member('_node', subpath[1:])})"
                )
            elif _ARRAY_INDEX.fullmatch(subpath):
                candidates.append(
                    f"transform(_under{start}, _node -> try_variant_get(_node, '${subpath}'))"
                )
        expr = let(
            f"_under{end}",
            f"filter(concat({', '.join(candidates)}), _node -> _node IS NOT NULL)",
            expr,
        )
    return let("_under0", f"array(try_parse_json({text}))", expr)


def scalar_text(value: str, text: str, segments: Iterable[str]) -> str:
    """Return ``value``, the string parsed at path ``segments`` in ``text``, or null if it was an object or array.

    Spark returns nested values as JSON strings. Only values that start with a bracket or brace are
    looked up again, to check whether they were strings in the source.
    """
    return unless_nested(value, variant_at(text, segments))


def scalar_elements(values: str, variant: str) -> str:
    """Null out nested objects and arrays in an array parsed as strings. ``variant`` is the same array."""
    variants = f"try_variant_get({variant}, '$', 'array<variant>')"
    scalars = f"zip_with({values}, {variants}, (_v, _t) -> {unless_nested('_v', '_t')})"
    return f"if(exists({values}, _v -> {_looks_nested('_v')}), {scalars}, {values})"


def scalar_members(values: str, variant: str) -> str:
    """Like ``scalar_elements``, for an object parsed as a map of strings."""
    variants = f"try_variant_get({variant}, '$', 'map<string,variant>')"
    scalars = f"map_zip_with({values}, {variants}, (_key, _v, _t) -> {unless_nested('_v', '_t')})"
    return f"if(exists(map_values({values}), _v -> {_looks_nested('_v')}), {scalars}, {values})"


def _looks_nested(value: str) -> str:
    return f"(startswith({value}, '[') OR startswith({value}, '{{'))"


def unless_nested(value: str, variant: str) -> str:
    """Like ``scalar_text``, for a value that is also available as a variant."""
    return f"if({_looks_nested(value)}, if(schema_of_variant({variant}) = 'STRING', {value}, NULL), {value})"


def extract_unknown_members(text: str, known_keys: Iterable[str]) -> str:
    """Return the object members not in ``known_keys`` as compact JSON with sorted keys; null if there are none."""
    known_array = f"array({literals(known_keys)})"
    members = f"try_variant_get(try_parse_json({text}), '$', 'map<string,variant>')"
    unknown_json = f"to_json(map_filter({members}, (key, value) -> NOT array_contains({known_array}, key)))"
    return f"if(size(array_except(json_object_keys({text}), {known_array})) > 0, {unknown_json}, NULL)"


def compact_json(value: str) -> str:
    """Serialize a struct as compact JSON, omitting null fields and lowercasing hexadecimal escapes."""
    lowercased = "_json"
    for digit in "ABCDEF":
        escape_pattern = literal(rf"(?<!\\)((?:\\\\)*+\\u00[01]){digit}")
        lowercased = (
            f"regexp_replace({lowercased}, {escape_pattern}, '$1{digit.lower()}')"
        )
    text = f"to_json({value}, map('ignoreNullFields', 'true'))"
    return let("_json", text, rf"if(contains(_json, '\\u00'), {lowercased}, _json)")
