"""Base64 and text encoding helpers for payloads."""

from __future__ import annotations

from logloom.functions.sql import literal

_HIGH_BYTES = "".join(map(chr, range(0x81, 0x100)))
_LOW_BYTES = "".join(map(chr, range(0x01, 0x80)))


def from_base64(data: str) -> str:
    """Decode ``data`` to bytes, or null if it is not valid base64."""
    return f"try_to_binary({data}, 'base64')"


def to_base64(text: str) -> str:
    """Encode the text's UTF-8 bytes as padded base64 without line breaks."""
    return rf"replace(base64(CAST({text} AS BINARY)), '\r\n', '')"


def decode_utf8(octets: str) -> str:
    """Decode bytes to a string, or null if they are not valid UTF-8."""
    return f"try_validate_utf8(CAST({octets} AS STRING))"


def ascii_text(octets: str) -> str:
    """Decode bytes as ASCII, clearing the high bit of each byte."""
    latin1 = f"decode({octets}, 'ISO-8859-1')"
    # translate() deletes characters that map to NUL, so 0x80 is replaced separately.
    masked = f"replace(translate({latin1}, {literal(_HIGH_BYTES)}, {literal(_LOW_BYTES)}), chr(128), chr(0))"
    return f"if(octet_length({latin1}) = length({octets}), CAST({octets} AS STRING), {masked})"
