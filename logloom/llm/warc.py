"""Write web pages to WARC archives with payload deduplication, and read archives back.

Tasks stream files through ``pyarrow.fs``, so a folder can be on any file system accessible to both PyArrow and Spark.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator
from datetime import datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from logloom.functions.sql import as_utc
from logloom.llm.arrays import iter_text_blocks
from logloom.llm.corpus import ROW_KEY, select_with_row_key
from logloom.llm.groups import with_group_aggregates
from logloom.llm.warc_format import digest, encode_record, read_records
from logloom.operators.frames import with_columns
from logloom.sources.file_tasks import resolve_filesystem
from logloom.storage.folders import Folder, materialize

# Archive size recommended by the WARC standard.
DEFAULT_FILE_BYTES = 10**9

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_BATCH_BYTES = 2**22

_HEADERS_TYPE = pa.map_(pa.string(), pa.string())
_RECORDS_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "compressed_bytes": pa.int64(),
        "headers": _HEADERS_TYPE,
        "http_headers": _HEADERS_TYPE,
        "payload": pa.binary(),
        "problem": pa.string(),
    }
)

Batches = Iterator[pa.RecordBatch]


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    file_bytes: int = DEFAULT_FILE_BYTES,
    level: int = 3,
) -> DataFrame:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a folder with no existing archives.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id is written as a response
    record and the rest as revisit records. Null ids sort last, ties are broken by hash, and only one of a set of
    duplicate rows becomes the response. Null ``html`` is treated as empty and a null ``url`` as ``about:blank``.
    Extra columns are ignored, and empty input writes no files. Returns one row per ``file`` with its ``records`` and
    ``bytes`` counts.

    Files are renamed to their final names only once complete, and a retried task rewrites the same files.
    """
    target = Folder(pages.sparkSession, folder)
    if target.has(".") and any(name.endswith(".warc.gz") for name in target.names(".")):
        raise FileExistsError(f"{folder} holds archives already")
    keyed_pages = select_with_row_key(
        pages,
        "page_id",
        "url",
        "binary(coalesce(html, '')) AS payload",
        id_column="page_id",
        content=("url", "html"),
    )
    digests = keyed_pages.where(f"length(payload) >= {min_revisit_bytes}").selectExpr(
        *ROW_KEY, "url", "unhex(sha2(payload, 256)) AS digest"
    )
    originals = with_group_aggregates(
        materialize(digests.distinct()),
        ["digest"],
        "_hash",
        original="min(struct(_id, _hash, url))",
    )
    records = with_columns(
        keyed_pages.join(originals.select(*ROW_KEY, "original"), ROW_KEY, "left"),
        copy="row_number() OVER (PARTITION BY _id, _hash ORDER BY _id)",
    )
    write_partition = partial(
        _write_files,
        folder=target.uri(),
        date=f"{as_utc(captured_at):%Y-%m-%dT%H:%M:%SZ}",
        file_bytes=file_bytes,
        level=level,
    )
    return materialize(
        records.mapInArrow(write_partition, "file string, records bigint, bytes bigint")
    )


def read_archives(
    spark: SparkSession, folder: str, max_record_bytes: int | None = None
) -> DataFrame:
    """Read the ``.warc.gz`` files under ``folder`` into one row per record. Each file is read sequentially by one task.

    The columns are ``record_type``, ``record_id``, ``url``, ``file``, ``offset``, ``compressed_bytes``, ``headers``,
    ``http_headers``, ``payload`` and ``problem``. Lengths and digests are validated. Invalid records have ``problem``
    set, and reading continues with the next record. Records of any size are read fully into memory unless
    ``max_record_bytes`` is set.
    """
    files = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.warc.gz", recursiveFileLookup=True)
        .load(folder)
    )
    records = files.select("path").mapInArrow(
        partial(_read_files, max_record_bytes=max_record_bytes),
        from_arrow_schema(_RECORDS_SCHEMA),
    )
    return records.selectExpr(
        "headers['warc-type'] AS record_type",
        "headers['warc-record-id'] AS record_id",
        "headers['warc-target-uri'] AS url",
        "*",
    )


def index_pages(records: DataFrame) -> DataFrame:
    """Index the pages written by ``write_archives``, resolving revisits against the responses in ``records``.

    Returns ``page_id``, the ``payload_bytes`` and ``payload_digest`` of the full payload, ``record_type``,
    ``refers_to`` (the original page id, for revisits), ``url``, ``file``, ``offset`` and ``problem``. A revisit with
    no valid response has ``problem`` set to ``no_response``.
    """
    entries = materialize(
        records.selectExpr(
            "try_cast(headers['page-id'] AS bigint) AS page_id",
            "bigint(length(payload)) AS payload_bytes",
            "substring_index(headers['warc-payload-digest'], ':', -1) AS payload_digest",
            "coalesce(headers['warc-refers-to'], record_id, '') AS response_id",
            "record_type",
            "url",
            "file",
            "offset",
            "problem",
        )
    )
    is_valid_response = "record_type = 'response' AND problem IS NULL"
    resolved = with_group_aggregates(
        entries,
        ["response_id"],
        "file, offset",
        response_page=f"min(page_id) FILTER (WHERE {is_valid_response})",
        response_bytes=f"min(payload_bytes) FILTER (WHERE {is_valid_response})",
    )
    return resolved.selectExpr(
        "page_id",
        "response_bytes AS payload_bytes",
        "payload_digest",
        "record_type",
        "IF(record_type = 'revisit', response_page, NULL) AS refers_to",
        "url",
        "file",
        "offset",
        "coalesce(problem, IF(record_type = 'revisit' AND response_bytes IS NULL, 'no_response', NULL)) AS problem",
    )


def _record_id(date: str, row: dict, copy_number: int) -> str:
    name = f"{date}/{row['_id']}/{row['_hash']}/{copy_number}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _target_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=_URI_SAFE_CHARS)


def _encode_page_record(page: dict, date: str, level: int) -> bytes:
    payload = page["payload"]
    original = page["original"]
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(date, page, page["copy"]),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": digest(payload),
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    http_header = _HTTP_HEADER_TEMPLATE % len(payload)
    if original is None or (original["_id"], original["_hash"], 1) == (
        page["_id"],
        page["_hash"],
        page["copy"],
    ):
        return encode_record(headers, http_header + payload, level)
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _record_id(date, original, 1),
        "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
    }
    return encode_record(headers | revisit_headers, http_header, level)


def _write_files(
    batches: Batches, folder: str, date: str, file_bytes: int, level: int
) -> Batches:
    fs, path = resolve_filesystem(folder)
    task = TaskContext.get()
    pages = (
        page
        for block in iter_text_blocks(batches, column="payload")
        for page in block.to_pylist()
    )
    members = (_encode_page_record(page, date, level) for page in pages)
    for file_index, first_member in enumerate(members):
        name = f"pages-{task.partitionId():05}-{file_index:03}.warc.gz"
        temp_path = f"{path}/{name}.{task.taskAttemptId()}.open"
        fs.create_dir(path)
        record_count = size = 0
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as stream:
            for member in chain([first_member], members):
                stream.write(member)
                record_count, size = record_count + 1, size + len(member)
                if size >= file_bytes:
                    break
        fs.move(temp_path, f"{path}/{name}")
        yield pa.record_batch(
            {"file": [f"{folder}/{name}"], "records": [record_count], "bytes": [size]}
        )


def _read_files(batches: Batches, max_record_bytes: int | None) -> Batches:
    rows, size = [], 0
    for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
        fs, path = resolve_filesystem(uri)
        with io.BufferedReader(fs.open_input_file(path), _BATCH_BYTES) as stream:
            for record in read_records(stream, max_record_bytes):
                rows.append({"file": uri, **record._asdict()})
                size += record.compressed_bytes + len(record.payload or b"")
                if size >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)
                    rows, size = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)
