"""Synthetic text and DataFrame builders for testing the training-data operators."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from logloom.operators.frames import with_columns

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    *(
        "_id",
        "_hash",
        "_row",
        "_salt",
        "row",
        "node",
        "cell",
        "digest",
        "start",
        "end",
        "length",
        "size",
        "x",
    ),
    *(
        "group",
        "kept",
        "words",
        "lines",
        "line",
        "leaf",
        "domain",
        "epoch",
        "part",
        "event",
        "payload",
        "spans",
        "n",
    ),
)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition documents DataFrame from ``(doc_id, text[, lang, source])`` tuples."""
    full_rows = [
        (*row, "en", "web")[:4] + (None if row[1] is None else len(row[1]),)
        for row in rows
    ]
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in full_rows], DOCUMENTS_SCHEMA
    )
    return spark.createDataFrame(table).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a dummy column for each of ``CONFLICTING_COLUMN_NAMES`` to expose name collisions."""
    return with_columns(df, **dict.fromkeys(CONFLICTING_COLUMN_NAMES, "'other'"))


def random_text(rng: random.Random, n_words: int) -> str:
    """Generate ``n_words`` random words, some containing multibyte characters."""
    alphabet = string.ascii_lowercase * 3 + "éüñ語𝒳"
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(n_words)
    )


def apply_word_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Apply up to ``n_edits`` random word substitutions, deletions or insertions."""
    words = text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = random_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


def apply_char_edits(
    rng: random.Random, text: str, n_edits: int, alphabet: str = "abé𝒳 "
) -> str:
    """Apply up to ``n_edits`` random character substitutions, deletions or insertions."""
    for _ in range(n_edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randint(0, 1) :]
        )
    return text


def edge_case_rows(rng: random.Random) -> list[tuple]:
    """Return rows covering null, blank and very long texts; null, negative and duplicate IDs; and a duplicate row."""
    duplicate_row = (9006, random_text(rng, 80), "en", "web")
    return [
        (9001, None, None, None),
        (9002, "", "en", None),
        (9003, " \n\t\r\n", None, "web"),
        (9004, "\n".join(random_text(rng, 50) for _ in range(1500)), "en", "web"),
        (9005, random_text(rng, 70), "en", "web"),
        (9005, random_text(rng, 70), None, None),
        (None, random_text(rng, 60), "en", "web"),
        (None, None, None, None),
        (-5, "x" * 5000, "en", "web"),
        duplicate_row,
        duplicate_row,
    ]
