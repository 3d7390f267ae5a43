"""Encode and parse WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_CHUNK_BYTES = 2**14
_HEADER_TERMINATOR = b"\r\n\r\n"
_HEADER_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")


class Record(NamedTuple):
    """A parsed WARC record. Header names are lowercase, and ``problem`` is None for a valid record."""

    offset: int
    compressed_bytes: int
    headers: dict[str, str]
    http_headers: dict[str, str]
    payload: bytes | None
    problem: str | None


def digest(data: bytes) -> str:
    """Return a digest in the ``sha1:<base32>`` format commonly used in WARC headers."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def encode_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Encode a record as one gzip member, adding the block's length and digest and omitting null headers."""
    fields = {
        **headers,
        "WARC-Block-Digest": digest(block),
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return zlib.compress(
        b"".join([header.encode(), _HEADER_TERMINATOR, block, _HEADER_TERMINATOR]),
        level,
        _GZIP_WBITS,
    )


def read_records(
    stream: BinaryIO, max_record_bytes: int | None = None
) -> Iterator[Record]:
    """Read an archive sequentially, holding one record in memory at a time.

    A member that fails to decompress is reported as a single corrupt record extending to the next valid member.
    The same applies to members larger than ``max_record_bytes``, an optional limit for untrusted archives.
    """
    offset, buffer, corrupt_record = 0, b"", None
    while buffer := buffer or stream.read(_CHUNK_BYTES):
        try:
            content, length, buffer = _decompress_member(
                stream, buffer, max_record_bytes
            )
        except _CorruptMemberError as error:
            corrupt_record = corrupt_record or Record(
                offset, 0, {}, {}, None, str(error)
            )
            offset, buffer = _find_next_member(stream, offset + 1)
            continue
        if corrupt_record:
            yield corrupt_record._replace(
                compressed_bytes=offset - corrupt_record.offset
            )
        yield Record(offset, length, *_parse_record(content))
        offset, corrupt_record = offset + length, None
    if corrupt_record:
        yield corrupt_record._replace(compressed_bytes=offset - corrupt_record.offset)


class _CorruptMemberError(Exception):
    """Raised when a gzip member cannot be read. The message is the ``problem`` code."""


def _decompress_member(
    stream: BinaryIO, chunk: bytes, max_bytes: int | None
) -> tuple[bytes, int, bytes]:
    """Decompress the member starting at ``chunk`` and return its content, compressed length and unused bytes."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    parts = []
    size = 0
    consumed = 0
    while chunk:
        try:
            parts.append(decompressor.decompress(chunk))
        except zlib.error as error:
            raise _CorruptMemberError("bad_gzip") from error
        size = size + len(parts[-1])
        consumed = consumed + len(chunk)
        if max_bytes is not None and size > max_bytes:
            raise _CorruptMemberError("too_large")
        if decompressor.eof:
            return (
                b"".join(parts),
                consumed - len(decompressor.unused_data),
                decompressor.unused_data,
            )
        chunk = stream.read(_CHUNK_BYTES)
    raise _CorruptMemberError("truncated")


def _find_next_member(stream: BinaryIO, offset: int) -> tuple[int, bytes]:
    """Scan from ``offset`` to the next gzip magic number or EOF. Return that offset and the bytes read from there."""
    stream.seek(offset)
    window = b""
    while chunk := stream.read(_CHUNK_BYTES):
        window = window[1 - len(_GZIP_MAGIC) :] + chunk
        offset += len(chunk)
        if (index := window.find(_GZIP_MAGIC)) >= 0:
            return offset - len(window) + index, window[index:]
    return offset, b""


def _parse_record(
    content: bytes,
) -> tuple[dict[str, str], dict[str, str], bytes | None, str | None]:
    raw_headers, separator, rest = content.partition(_HEADER_TERMINATOR)
    if not (separator and raw_headers.startswith(b"WARC/")):
        return {}, {}, None, "not_warc"
    headers = _fields(raw_headers)
    length = headers.get("content-length", "")
    if (
        not re.fullmatch("[0-9]{1,18}", length)
        or rest[int(length) :] != _HEADER_TERMINATOR
    ):
        return headers, {}, None, "bad_length"

    payload = block = rest[: int(length)]
    http_headers = {}
    if headers.get("content-type", "").startswith("application/http"):
        raw_http_headers, _, payload = block.partition(_HEADER_TERMINATOR)
        http_headers = _fields(raw_http_headers)
    problem = None
    if not _digest_matches(headers.get("warc-block-digest"), block):
        problem = "bad_block_digest"
    elif headers.get("warc-type") != "revisit" and not _digest_matches(
        headers.get("warc-payload-digest"), payload
    ):
        problem = "bad_payload_digest"
    return headers, http_headers, payload, problem


def _fields(raw_headers: bytes) -> dict[str, str]:
    lines = _HEADER_FOLD_PATTERN.sub(" ", raw_headers.decode(errors="replace")).split(
        "\r\n"
    )[1:]
    return {
        name.strip().lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }


def _digest_matches(expected: str | None, data: bytes) -> bool:
    """Return True if the expected digest (base32 or hex) is missing or matches ``data``."""
    if expected is None:
        return True
    label, _, value = expected.partition(":")
    algorithm = label.lower().replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    actual = hashlib.new(algorithm, data).digest()
    return value.lower() == actual.hex() or value.upper().rstrip(
        "="
    ) == base64.b32encode(actual).decode().rstrip("=")
