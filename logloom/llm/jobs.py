"""Jobs that run the operators with production settings on a directory of tables.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url, html) and
``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

import os
from datetime import UTC, datetime
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from logloom.functions.sql import literal, literals
from logloom.llm.clustering import cluster_vectors, within_64_bits
from logloom.llm.corpus import read_table
from logloom.llm.credentials import RULES, find_secrets
from logloom.llm.lines import find_duplicate_lines
from logloom.llm.mixing import MixtureConfig, sample_mixture
from logloom.llm.near_duplicates import find_near_duplicate_groups
from logloom.llm.packing import pack_documents
from logloom.llm.quality import score_quality
from logloom.llm.repeats import remove_duplicate_substrings
from logloom.llm.sharding import ROW_SIZE_SQL, shard_documents
from logloom.llm.warc import index_pages, read_archives, write_archives
from logloom.storage.folders import create_scratch_folder

TOKENIZER_NAME = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1
NUM_SHARDS = 40

TRAINING_MIX = MixtureConfig(
    domains={
        f"src{source_id}": "books" if source_id < 7 else "manuals"
        for source_id in range(1, 10)
    },
    domain_weights={"web": 0.5, "books": 0.3, "manuals": 0.2},
    lang_weights={"en": 4.0, "de": 2.0, "fr": 2.0, "es": 2.0},
    source_weights={"src0": 4.0},
    corpus_multiple=0.8,
    max_epochs=2.0,
    seed=1,
)


def default_tokenizer_file() -> str:
    """Return the production tokenizer's path, using the ``TOKENIZER_DIR`` environment variable."""
    return f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_NAME}"


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate substring counts and a digest of its deduplicated text."""
    return remove_duplicate_substrings(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def training_mixture(
    spark: SparkSession, data_dir: str, recipe: MixtureConfig = TRAINING_MIX
) -> DataFrame:
    """Return the documents sampled for the training mixture and the epochs they appear in."""
    return sample_mixture(read_table(spark, data_dir, "documents"), recipe)


def archived_page_index(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Archive all pages to ``folder`` (a scratch folder by default) and index them by reading the archives back."""
    folder = folder or create_scratch_folder(spark)
    write_archives(read_table(spark, data_dir, "pages"), folder, datetime.now(UTC))
    return index_pages(read_archives(spark, folder)).drop("file", "offset")


def line_deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with exact and near duplicates of earlier corpus lines removed."""
    return find_duplicate_lines(read_table(spark, data_dir, "documents"))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it is suitable for training."""
    return score_quality(read_table(spark, data_dir, "documents"))


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the group of exact and near duplicates that each document belongs to."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def packing_report(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed training sequences and a checksum of its token ids."""
    documents = read_table(spark, data_dir, "documents")
    return pack_documents(
        documents, tokenizer_file or default_tokenizer_file(), END_OF_DOCUMENT_ID
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's high-confidence secret counts by kind, a digest of their spans, and all ``spans``."""
    strong_kinds = [rule.kind for rule in RULES if rule.strong]
    serialize_spans = "array_join(transform({}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')".format
    return find_secrets(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, span -> span.kind = {literal(kind)}))) AS n_{kind}"
            for kind in strong_kinds
        ),
        f"sha2({serialize_spans(f'filter(spans, span -> span.kind IN ({literals(strong_kinds)}))')}, 256) AS base_sha256",
        f"{serialize_spans('spans')} AS spans",
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's cluster, squared distance, cluster and total inertia, and centroid digest."""
    embeddings = read_table(spark, data_dir, "embeddings")
    clustering = cluster_vectors(
        embeddings, k=8, dimensions=64, rounds=10, scale=1024, seed=3
    )
    digests = (
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in clustering.centroids
    )
    return clustering.assignments.selectExpr(
        "*",
        f"bigint(array({literals(map(within_64_bits, clustering.inertias))})[cluster]) AS cluster_inertia",
        f"bigint({literal(within_64_bits(sum(clustering.inertias)))}) AS inertia",
        f"string(array({literals(digests)})[cluster]) AS centroid_sha256",
    )


def shard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, checksum, shard and slot.

    Shards are balanced by bytes, so adding a shard can reassign any row.
    """
    columns = (
        "doc_id",
        f"{ROW_SIZE_SQL} AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'bytes' AS law",
    )
    sharded = shard_documents(
        read_table(spark, data_dir, "documents"), NUM_SHARDS, columns
    )
    return sharded.selectExpr("*", "int(NULL) AS grown_shard")
