"""Build packed training sequences from raw documents: filter, deduplicate, mix and pack.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

Every stage handles text of any length without truncation and returns an empty DataFrame for empty input. All stages
except the last pass extra columns through unchanged, regardless of their names.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from logloom.llm.corpus import read_table
from logloom.llm.jobs import END_OF_DOCUMENT_ID, TRAINING_MIX, default_tokenizer_file
from logloom.llm.lines import drop_duplicate_lines
from logloom.llm.mixing import mix_documents
from logloom.llm.near_duplicates import drop_near_duplicates
from logloom.llm.packing import pack_documents
from logloom.llm.quality import MIN_WORDS, drop_low_quality
from logloom.session import build_session
from logloom.storage.folders import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and outlier documents.

    Rows with null or empty text are dropped. Duplicate rows are either all kept or all dropped.
    """
    return drop_low_quality(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines across the corpus and drop documents that become too short for the quality rules.

    Each line is kept in the document with the lowest ID (nulls last). Rows with null or empty text are kept, and rows
    with the same ID and text are deduplicated.
    """
    return drop_duplicate_lines(docs, min_words=MIN_WORDS)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID (nulls last) in each cluster of near-duplicates.

    Null or empty text never counts as a near-duplicate. Rows with the same ID and text are deduplicated.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample overrepresented sources and upsample underrepresented ones. A document sampled twice yields two rows.

    A null language or source forms its own group. Rows with null or empty text are never sampled, and duplicate rows
    are sampled together.
    """
    return mix_documents(docs, TRAINING_MIX)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and assign each chunk, with its token IDs, to a sequence.

    Every row is packed regardless of its ID. Null or empty text yields only the end-of-document token.
    """
    return pack_documents(docs, default_tokenizer_file(), END_OF_DOCUMENT_ID)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("ngram_jaccard_join", deduplicate_documents),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output_dir)
