"""List, inspect and read files on executors with ``pyarrow.fs`` to work around limits of Spark's file sources.

Spark's sources skip empty files and names that start with ``_`` or ``.``, infer the codec from the file name, and
either fail the whole job on a corrupt file or silently keep its readable prefix. They also collect every file's status
on the driver, which for tiny files is a large overhead relative to their size.
"""

from __future__ import annotations

import io
import re
import sys
from codecs import BOM_UTF8
from collections.abc import Iterable, Iterator
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyarrow.parquet import ParquetFile
from pyspark import cloudpickle

# Pickle the task functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]

FILE_LISTING_SCHEMA = pa.schema({"file_path": pa.string(), "size": pa.int64()})
INSPECTION_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "codec": pa.string(),
        "problem": pa.string(),
        "tiny": pa.bool_(),
    }
)
BLOCKS_SCHEMA = pa.schema(
    {"address": pa.string(), "modified_ns": pa.int64(), "lines": pa.binary()}
)

# Magic bytes that identify each compression codec.
CODEC_SIGNATURES = {
    "gzip": rb"\x1f\x8b",
    "bz2": rb"BZh[1-9]",
    "zstd": rb"\x28\xb5\x2f\xfd",
    "lz4": rb"\x04\x22\x4d\x18",
}
# Magic bytes of the checksum sidecar files that Hadoop writes on a local file system.
_CHECKSUM_SIGNATURE = b"crc\0"
# Matches Arrow error messages that indicate corrupt data rather than a storage failure.
_DECODING_ERROR_PATTERN = re.compile(
    r"Truncated compressed|\w+ (inflate|decompress\w*) failed|Corrupt \w+ compressed"
    r"|Parquet (magic bytes|file size)|Couldn't deserialize thrift|could not verify page integrity"
)
_PARQUET = "parquet"
_SMALL_FILE_BYTES = 2**15
_BLOCK_BYTES = 2**20
_BLOCK_ROWS = 1024


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    fs, path = FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe="/:@"))
    return fs, path.rstrip("/")


def list_entries(subfolders: Batches, folder: str, recursive: bool) -> Batches:
    """Expand each subfolder row (null ``size``) into its entries or, if ``recursive``, all files beneath it."""
    fs, root = resolve_filesystem(folder)
    for batch in subfolders:
        yield batch.filter(batch["size"].is_valid()).cast(FILE_LISTING_SCHEMA)
        for name in batch.filter(batch["size"].is_null())["file_path"].to_pylist():
            selector = FileSelector(
                f"{root}/{name}".rstrip("/"), allow_not_found=True, recursive=recursive
            )
            entries = (
                entry
                for entry in fs.get_file_info(selector)
                if entry.is_file or not recursive
            )
            yield from _to_record_batches(
                ((entry.path[len(root) + 1 :], entry.size) for entry in entries),
                FILE_LISTING_SCHEMA,
            )


def inspect(files: Batches, folder: str, parquet: bool = False) -> Batches:
    """Report each file's ``codec`` (from its magic bytes), any ``problem`` reading it fully, and if it is ``tiny``.

    If ``parquet`` is set, every file is validated as Parquet. Unrecognized errors may be transient, so they fail the
    task and let Spark retry it.
    """
    fs, root = resolve_filesystem(folder)

    def inspect_file(name: str) -> Iterator[tuple]:
        codec = problem = is_small = None
        try:
            with fs.open_input_file(f"{root}/{name}") as file:
                is_small, magic_bytes = file.size() <= _SMALL_FILE_BYTES, file.read(4)
            if magic_bytes == _CHECKSUM_SIGNATURE and re.search(
                r"(^|/)\.[^/]+\.crc$", name
            ):
                return
            codecs = (
                codec
                for codec, signature in CODEC_SIGNATURES.items()
                if re.match(signature, magic_bytes)
            )
            if codec := _PARQUET if parquet else next(codecs, None):
                _verify_file_decodes(fs, f"{root}/{name}", codec)
        except FileNotFoundError:
            problem = "vanished"
        except PermissionError:
            problem = "permission denied"
        except (OSError, pa.ArrowInvalid) as error:
            if not _DECODING_ERROR_PATTERN.match(str(error)):
                raise
            problem = f"damaged {codec}: {error}"
        yield name, codec, problem, is_small

    for batch in files:
        yield from _to_record_batches(
            (
                row
                for name in batch["file_path"].to_pylist()
                for row in inspect_file(name)
            ),
            INSPECTION_SCHEMA,
        )


def _verify_file_decodes(fs: FileSystem, path: str, codec: str) -> None:
    if codec == _PARQUET:
        with fs.open_input_file(path) as file:
            for _ in ParquetFile(file, page_checksum_verification=True).iter_batches(
                _BLOCK_ROWS
            ):
                pass
    else:
        with fs.open_input_stream(path, compression=codec) as file:
            while file.read(_BLOCK_BYTES):
                pass


def read_blocks(files: Batches, folder: str, address_prefix: str) -> Batches:
    """Read inspected files sequentially in blocks of complete ``lines``, stripping each block's trailing newline."""
    fs, root = resolve_filesystem(folder)

    def read_file(name: str, codec: str | None) -> Iterator[tuple]:
        metadata = (
            quote(f"{address_prefix}/{name}"),
            fs.get_file_info(f"{root}/{name}").mtime_ns or 0,
        )
        with io.BufferedReader(
            fs.open_input_stream(f"{root}/{name}", compression=codec)
        ) as file:
            block = file.read(_BLOCK_BYTES).removeprefix(BOM_UTF8)
            while block:
                yield *metadata, (block + file.readline()).removesuffix(b"\n")
                block = file.read(_BLOCK_BYTES)

    for batch in files:
        rows = (
            row
            for file in batch.to_pylist()
            for row in read_file(file["file_path"], file["codec"])
        )
        yield from _to_record_batches(rows, BLOCKS_SCHEMA, rows_each=16)


def _to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema, rows_each: int = 10_000
) -> Batches:
    return (
        pa.record_batch(list(map(list, zip(*chunk))), schema)
        for chunk in batched(rows, rows_each)
    )
