"""Parsing of URLs, header blocks and IP addresses in web logs."""

from __future__ import annotations

from logloom.functions.sql import literal

# The percent-encoded line feed that terminates each header in a logged header block.
HEADER_END = "%0A"

_UNESCAPED_PERCENT = literal(r"%(?![0-9A-Fa-f]{2})")
_PATH = literal(r"^(?:[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)?([^?#]*)")
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})"
_IPV4 = literal(rf"^{_OCTET}(?:\.{_OCTET}){{3}}\z")


def percent_decode(text: str, passes: int = 1) -> str:
    """Decode ``%HH`` escapes as UTF-8, preserving ``+`` and any ``%`` that does not start a valid escape."""
    decoded = text
    for _ in range(passes):
        decoded = f"url_decode(regexp_replace(replace({decoded}, '+', '%2B'), {_UNESCAPED_PERCENT}, '%25'))"
    return f"if(contains({text}, '%'), {decoded}, {text})"


def url_path(url: str) -> str:
    """Extract the path of an absolute or relative URL, without the query or fragment. Spaces are allowed."""
    return f"regexp_extract({url}, {_PATH}, 1)"


def header_lines(block: str) -> str:
    """Split a header block into ``name:value`` lines, dropping the last line if it is truncated."""
    lines = f"split(coalesce({block}, ''), {literal(HEADER_END)})"
    return f"slice({lines}, 1, size({lines}) - 1)"


def header_names(lines: str) -> str:
    """Extract the text before the first colon of each header line, without decoding it."""
    return f"transform({lines}, line -> substring_index(line, ':', 1))"


def header_values(lines: str) -> str:
    """Extract and decode each header value. A leading colon, as in ``:authority``, is not a separator."""
    values = f"transform({lines}, line -> substr(line, locate(':', concat(line, ':'), 2) + 1))"
    return f"transform({values}, encoded -> {percent_decode('encoded')})"


def ipv4_to_number(address: str) -> str:
    """Convert a dotted-decimal IPv4 address to an integer; null for any other input."""
    octets = [
        f"CAST(substring_index(substring_index({address}, '.', {n}), '.', -1) AS BIGINT) * {256 ** (4 - n)}"
        for n in (1, 2, 3, 4)
    ]
    return f"if({address} RLIKE {_IPV4}, {' + '.join(octets)}, NULL)"
