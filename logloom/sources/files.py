"""Read log files from an object store: delimited lines, JSON Lines, or one pretty-printed JSON object per file.

Spark's file source discovers the files and its text source reads them. ``file_tasks`` validates them first, and reads
only the files that Spark would skip or misread, plus small files when a batch contains thousands of them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cached_property, partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from logloom.functions import json
from logloom.functions.sql import literal
from logloom.operators.frames import cached, summarize, with_columns
from logloom.operators.lookup import lookup_join
from logloom.sources import file_tasks
from logloom.sources.records import (
    ERROR_COLUMN,
    FILE_PATH,
    RAW_COLUMN,
    TEXT_COLUMN,
    Records,
)
from logloom.storage.folders import Folder, escape_glob

POSITION_COLUMNS = (FILE_PATH, "piece_pos")

FILES_PER_BATCH = 10_000
# If a batch has more small files than this, executors read them directly to avoid per-file lookups on the driver.
SMALL_FILE_COUNT_THRESHOLD = 1_000

# Paths that Spark's file listing may skip, or that Hadoop cannot open.
_IS_HIDDEN_PATH = f"""{FILE_PATH} RLIKE {literal(r"(^|/)[_.]|[.]_COPYING_(/|$)|:")}"""
# The codec that Spark's text source infers from the file extension.
_CODEC_FROM_EXTENSION = f"""CASE WHEN endswith({FILE_PATH}, '.gz') THEN 'gzip' WHEN endswith({FILE_PATH}, '.bz2') THEN 'bz2'
    WHEN {FILE_PATH} RLIKE '(?i)[.](gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)$' THEN 'other' END"""
_IS_NATIVELY_READABLE = f"NOT {_IS_HIDDEN_PATH} AND codec <=> {_CODEC_FROM_EXTENSION}"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_SPLIT_KEY = ["address", "split_start"]
# Estimated cost of opening a file, used to pack files into tasks. Spark's 4 MiB default caps a task at 32 small files.
_OPEN_COST_BYTES = 2**17


class LogFolder:
    """A folder of log files, read recursively. Files are identified by their relative ``file_path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        folder = Folder(spark, path)
        self.spark = spark
        self.uri = folder.uri().rstrip("/")
        self._root = folder.absolute_path().rstrip("/")
        self._cores = spark.sparkContext.defaultParallelism

    def arrivals(self, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Stream the paths of incoming files regardless of age, excluding those listed by ``passed_over``."""
        return self.landed_in("", maxFilesPerTrigger=files_per_batch).where(
            f"NOT {_IS_HIDDEN_PATH}"
        )

    def landed_in(self, subfolder: str, **rate_limit_options: int) -> DataFrame:
        """Stream the paths that Spark's file source discovers in a subfolder, without reading file contents."""
        reader = self._finding.readStream.format("binaryFile").options(
            recursiveFileLookup=True,
            ignoreMissingFiles=True,
            maxFileAge="3650000d",
            **rate_limit_options,
        )
        files_df = reader.schema(_BINARY_FILE_SCHEMA).load(
            escape_glob(f"{self.uri}/{subfolder}".rstrip("/"))
        )
        return self._handed_over(
            files_df.selectExpr(f"substr(path, {len(self.uri) + 2}) AS {FILE_PATH}")
        )

    def passed_over(self) -> DataFrame:
        """List the files that Spark's sources skip: empty files and hidden paths.

        The listing is distributed across executors by subfolder.
        """
        top_level_df = self._in_tasks(
            self.spark.sql(f"SELECT '' AS {FILE_PATH}, bigint(NULL) AS size"),
            partial(file_tasks.list_entries, recursive=False),
            file_tasks.FILE_LISTING_SCHEMA,
        )
        repartitioned_df = top_level_df.repartition(self._cores, FILE_PATH)
        files_df = self._in_tasks(
            repartitioned_df,
            partial(file_tasks.list_entries, recursive=True),
            file_tasks.FILE_LISTING_SCHEMA,
        )
        return files_df.where(f"size = 0 OR {_IS_HIDDEN_PATH}").select(FILE_PATH)

    def inspect(self, files_df: DataFrame, *, parquet: bool = False) -> DataFrame:
        """Detect each file's ``codec`` from its magic bytes, and set ``problem`` if it cannot be read in full.

        Hadoop checksum files are excluded. Only four bytes of an uncompressed file are read, unless ``parquet`` is set.
        """
        paths_df = (
            files_df.select(FILE_PATH).repartition(self._cores, FILE_PATH).distinct()
        )
        return self._in_tasks(
            paths_df,
            partial(file_tasks.inspect, parquet=parquet),
            file_tasks.INSPECTION_SCHEMA,
        )

    def scan(self, files_df: DataFrame) -> DataFrame:
        """Read the lines of the files that passed inspection, each with its file's ``address`` and split offset.

        Paths for Spark's native reader are collected to the driver, so pass at most one batch of such files.
        """
        valid_df = files_df.where("problem IS NULL")
        has_many_small_files = (
            "tiny" in files_df.columns
            and valid_df.where("tiny").count() > SMALL_FILE_COUNT_THRESHOLD
        )
        use_native_reader = (
            f"{_IS_NATIVELY_READABLE} AND tiny IS NOT TRUE"
            if has_many_small_files
            else _IS_NATIVELY_READABLE
        )
        path_rows = (
            valid_df.selectExpr(f"if({use_native_reader}, {FILE_PATH}, NULL)")
            .distinct()
            .collect()
        )
        paths = [
            escape_glob(f"{self.uri}/{relative_path}")
            for (relative_path,) in path_rows
            if relative_path
        ]
        text_df = self._reading.read.text(
            paths, lineSep="\n", recursiveFileLookup=True
        ).selectExpr(
            "_metadata.file_path AS address",
            "_metadata.file_block_start AS split_start",
            "_metadata.file_modification_time AS modified_at",
            "value AS line",
        )
        lines = self._handed_over(text_df)
        if len(paths) == len(path_rows):
            return lines
        fallback_df = valid_df.where(f"NOT ({use_native_reader})").repartition(
            self._cores, FILE_PATH
        )
        blocks_df = self._in_tasks(
            fallback_df,
            partial(file_tasks.read_blocks, address_prefix=self._root),
            file_tasks.BLOCKS_SCHEMA,
        )
        return lines.union(
            blocks_df.selectExpr(
                "address",
                "0L",
                "timestamp_millis(modified_ns div 1000000)",
                r"explode(split(string(lines), '\n'))",
            )
        )

    @contextmanager
    def lines(self, files_df: DataFrame) -> Iterator[DataFrame]:
        """Yield the lines from ``scan`` with their positions. The scan is cached for the duration of the context.

        ``line_pos`` is the zero-based line number, ``piece_pos`` counts only non-blank lines, and ``line_id`` is the
        line number plus a hash of the file's address. Tasks number the lines of their own splits, and a lookup of
        per-split offsets makes those file-relative. This avoids shuffling lines or sorting a large file in one task.
        """
        numbered_df = self.scan(files_df).selectExpr(
            "*",
            "monotonically_increasing_id() AS _line",
            f"if({_trim_line('line')} = '', NULL, monotonically_increasing_id()) AS _piece",
        )
        with cached(numbered_df), cached(self._splits(numbered_df)) as splits_df:
            yield lookup_join(numbered_df, splits_df, _SPLIT_KEY, "inner").selectExpr(
                FILE_PATH,
                "modified_at",
                "may_be_one_object",
                "_line + line_shift AS line_pos",
                "_piece + piece_shift AS piece_pos",
                "first_id + (_line + line_shift) AS line_id",
                "line",
            )

    def _splits(self, numbered_df: DataFrame) -> DataFrame:
        """Compute per-split offsets from row IDs to file positions, and flag files that may be one JSON object.

        In a multiline object, JSON punctuation links each line to the next, and the first line leaves the object open.
        """
        trimmed_df = with_columns(
            numbered_df, text=f"if(_piece IS NULL, NULL, {_trim_line('line')})"
        )
        # Skip the expensive brace count for lines that look like complete events: they are common, and loose_ends detects them.
        opens_object = f"startswith(text, '{{') AND (endswith(text, '}}') OR {json.count_unclosed_braces('text')} > 0)"
        splits_df = summarize(
            trimmed_df,
            _SPLIT_KEY,
            lines="count(*)",
            pieces="count(_piece)",
            first_line="min(_line)",
            first_piece="min(_piece)",
            loose_ends=f"count_if(NOT {_any_char_predicate('endswith', 'text', '{[,:')}) "
            f"- count_if({_any_char_predicate('startswith', 'text', '}],:')})",
            first_opening=f"min(if({opens_object}, _piece, NULL))",
            last_closing="max(if(endswith(text, '}'), _piece, NULL))",
        )
        file_window = "OVER (PARTITION BY address)"
        cumulative_window = "OVER (PARTITION BY address ORDER BY split_start)"
        non_blank_split_start = "if(pieces > 0, split_start, NULL)"
        path_expr = "url_decode(replace(regexp_replace(address, '^[^/]*:(//[^/]*)?', ''), '+', '%2B'))"
        return splits_df.repartition(self._cores, "address").selectExpr(
            *_SPLIT_KEY,
            f"substr({path_expr}, {len(self._root) + 2}) AS {FILE_PATH}",
            f"shiftrightunsigned(xxhash64({literal(self.uri)}, {path_expr}), 2) AS first_id",
            f"sum(lines) {cumulative_window} - lines - first_line AS line_shift",
            f"sum(pieces) {cumulative_window} - pieces - first_piece AS piece_shift",
            f"""sum(pieces) {file_window} > 1 AND sum(loose_ends) {file_window} <= 1
                AND min_by(first_opening <=> first_piece, {non_blank_split_start}) {file_window}
                AND max_by(last_closing <=> first_piece + pieces - 1, {non_blank_split_start}) {file_window} AS may_be_one_object""",
        )

    @cached_property
    def _finding(self) -> SparkSession:
        """The session used for file discovery. It reads no contents, so the driver does not need block locations."""
        return self._session_with({"spark.sql.sources.ignoreDataLocality": "true"})

    @cached_property
    def _reading(self) -> SparkSession:
        return self._session_with({})

    def _session_with(self, extra_defaults: dict[str, str]) -> SparkSession:
        """Create a session with defaults tuned for many small files. The caller's own settings take precedence.

        By default Spark lists each file of a batch in a separate task, whose result is as large as a small log
        file. File sources read these settings from the session that created them, not from reader options.
        """
        session = self.spark.newSession()
        defaults = {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                2 * self._cores
            ),
            "spark.sql.files.openCostInBytes": str(_OPEN_COST_BYTES),
            **extra_defaults,
        }
        for key, value in (
            defaults | self.spark.conf.getAll
        ).items() - session.conf.getAll.items():
            if session.conf.isModifiable(key) or not key.startswith("spark."):
                session.conf.set(key, value)
        return session

    def _handed_over(self, df: DataFrame) -> DataFrame:
        """Rebind a helper session's DataFrame to the caller's session, which runs it and owns its streaming query."""
        view = f"files_{uuid.uuid4().hex}"
        database = self.spark.conf.get("spark.sql.globalTempDatabase")
        df.createGlobalTempView(view)
        try:
            return self.spark.table(f"{database}.{view}")
        finally:
            self.spark.catalog.dropGlobalTempView(view)

    def _in_tasks(
        self, files_df: DataFrame, map_fn: Callable, output_schema: pa.Schema
    ) -> DataFrame:
        return files_df.mapInArrow(
            partial(map_fn, folder=self.uri), from_arrow_schema(output_schema)
        )


def json_records(lines: DataFrame, source: str) -> Records:
    """Build records from ``LogFolder.lines``: one per file if it is a single JSON object, else one per non-blank line.

    Lines are only shuffled and concatenated for files that look like a single object.
    """
    json_lines_df = lines.where(
        "NOT may_be_one_object AND piece_pos IS NOT NULL"
    ).selectExpr(
        FILE_PATH,
        "int(piece_pos) AS piece_pos",
        f"btrim(line, {json.WHITESPACE}) AS piece",
    )
    # Spark does not coalesce the final shuffle partitions of a cached plan, so every batch would run them all.
    num_partitions = lines.sparkSession.sparkContext.defaultParallelism
    contents_df = summarize(
        lines.where("may_be_one_object").repartition(num_partitions, FILE_PATH),
        [FILE_PATH],
        content=r"array_join(sort_array(collect_list(struct(line_pos, line))).line, '\n')",
    )
    return _to_records(json_lines_df.union(_split_payloads(contents_df)), source)


def delimited_records(lines: DataFrame, source: str) -> Records:
    """Build one untrimmed record per non-empty line of ``LogFolder.lines``, positioned by line number.

    As with streamed lines, each record has a ``record_id`` and an ``arrived_at``, here the file's modification time.
    """
    records_df = non_empty_lines(lines).selectExpr(
        FILE_PATH,
        "int(line_pos) AS piece_pos",
        "line_id AS record_id",
        "modified_at AS arrived_at",
        f"line AS {TEXT_COLUMN}",
        f"string(NULL) AS {ERROR_COLUMN}",
        f"line AS {RAW_COLUMN}",
    )
    return Records(
        records_df, source, POSITION_COLUMNS, kept=("record_id", "arrived_at")
    )


def non_empty_lines(lines: DataFrame) -> DataFrame:
    """Strip the trailing CR left by CRLF line endings, then drop empty lines."""
    stripped_line = r"if(endswith(line, '\r'), trim(TRAILING '\r' FROM line), line)"
    return with_columns(lines, line=stripped_line).where("line != ''")


def file_records(files_df: DataFrame, source: str) -> Records:
    """Build records like ``json_records``, from files already loaded as ``file_path`` and ``content`` columns."""
    return _to_records(_split_payloads(files_df), source)


def _any_char_predicate(function_name: str, text: str, characters: str) -> str:
    return f"({' OR '.join(f'{function_name}({text}, {literal(character)})' for character in characters)})"


def _trim_line(line: str) -> str:
    """Return SQL that trims a line. Spark's trim scans the whole string, so it is only applied to padded lines."""
    is_padded = " OR ".join(
        _any_char_predicate(function_name, line, " \t\r")
        for function_name in ("startswith", "endswith")
    )
    return f"if({is_padded}, btrim({line}, {json.WHITESPACE}), {line})"


def _split_payloads(files_df: DataFrame) -> DataFrame:
    return files_df.selectExpr(
        FILE_PATH, f"posexplode({json.split_payload('content')}) AS (piece_pos, piece)"
    )


def _to_records(events_df: DataFrame, source: str) -> Records:
    records_df = events_df.selectExpr(
        *POSITION_COLUMNS,
        f"piece AS {TEXT_COLUMN}",
        f"string(NULL) AS {ERROR_COLUMN}",
        f"piece AS {RAW_COLUMN}",
    )
    return Records(records_df, source, POSITION_COLUMNS)
