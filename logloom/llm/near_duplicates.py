"""Exact Jaccard similarity self-join on word shingles, using parity sketches (see ``parity_sketch``).

1. Texts with identical shingle sets are deduplicated into one *node*.
2. In each size band, a node's sketch is split into blocks, and block frequencies are counted.
3. Prefix filtering: a node that may differ from a match by ``d`` shingles selects its ``d + 1`` rarest blocks. By
   the pigeonhole principle, two similar nodes both select their rarest shared block. Boilerplate produces frequent
   blocks, which are not selected, and most nodes select only blocks that are unique to them.
4. The nodes that selected a block form a candidate group called a *cell*, identified by the minimum node that
   has the block. The many blocks shared by near duplicates therefore map to one cell.
5. Within a cell, the Hamming distance between folded sketches prunes most pairs, and the rest are verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from logloom.llm.arrays import iter_group_blocks, iter_runs, iter_text_blocks
from logloom.llm.collisions import (
    PACKET_SCHEMA,
    bucket_count,
    pack_keys,
    find_shared_keys,
)
from logloom.llm.components import connected_components
from logloom.llm.corpus import (
    ROW_KEY,
    to_keyed_struct,
    materialize_and_clean_shuffle,
    select_with_row_key,
)
from logloom.llm.groups import (
    bitmap_inner_join,
    salted_join,
    assign_tiles,
    with_group_aggregates,
)
from logloom.llm.parity_sketch import (
    SimilarityConfig,
    compute_block_keys,
    fold_sketches,
    shingle_sets,
)
from logloom.operators.frames import MetricsCollector, summarize, with_columns
from logloom.storage.folders import materialize, materialize_with_count

NODES_PER_CHUNK = 256

_SHINGLES_PER_CHUNK = 1_000_000

Batches = Iterator[pa.RecordBatch]


def find_near_duplicate_groups(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    nodes_per_chunk: int = NODES_PER_CHUNK,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in its connected component.

    Similar texts are connected, with no false negatives. A null or blank text has no shingles and no edges. Ids
    may be duplicated or null; a component with only null ids has a null ``component_id``. Repeated rows count as
    duplicates of each other, and very long texts are compared on all their shingles. Extra columns are ignored, and
    empty input returns no rows.
    """
    groups = _groups(documents, similarity, nodes_per_chunk)
    return groups.selectExpr("doc_id", "n_shingles", "first.doc_id AS component_id")


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row with the minimum id per group (see ``find_near_duplicate_groups``), preserving all columns.

    Texts without words are all kept, but rows with the same id and text are deduplicated.
    """
    canonical_keys = (
        _groups(documents, similarity, NODES_PER_CHUNK)
        .filter("struct(_id, _hash) = first.key")
        .select(ROW_KEY)
    )
    return (
        to_keyed_struct(documents)
        .join(canonical_keys, ROW_KEY, "left_semi")
        .dropDuplicates(ROW_KEY)
        .select("_row.*")
    )


def find_similar_pairs(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    nodes_per_chunk: int = NODES_PER_CHUNK,
) -> DataFrame:
    """Return all pairs ``(doc_id, other_id)`` of similar but distinct shingle sets, each identified by its minimum id.

    The number of pairs is quadratic in the size of a near-duplicate group, so use ``find_near_duplicate_groups``
    for a raw corpus. Edge cases are handled the same way as in that function.
    """
    rows, candidates = _generate_candidates(documents, similarity)
    members = assign_tiles(
        _build_cell_members(candidates, nodes_per_chunk),
        "pmod(xxhash64(node, cell), chunks)",
        "chunks",
    )
    edges = _verify(members, candidates, similarity, spanning=False)
    canonical_rows = rows.filter("row = node")
    id_pairs = (
        edges.distinct()
        .join(canonical_rows.selectExpr("node AS a", "doc_id AS one"), "a")
        .join(canonical_rows.selectExpr("node AS b", "doc_id AS other"), "b")
    )
    return id_pairs.selectExpr("array_sort(array(one, other)) AS ids").selectExpr(
        "ids[0] AS doc_id", "ids[1] AS other_id"
    )


def _groups(
    documents: DataFrame, similarity: SimilarityConfig, nodes_per_chunk: int
) -> DataFrame:
    """Label each row with the key of the ``first`` row in its connected component."""
    rows, candidates = _generate_candidates(documents, similarity)
    labels = _find_components(candidates, similarity, nodes_per_chunk)
    first_row_expr = "min(struct(doc_id IS NULL, struct(_id, _hash) AS key, doc_id))"
    nodes = with_group_aggregates(
        _with_root(rows.filter("row = node"), labels),
        ["root"],
        "node",
        first=first_row_expr,
    )
    return salted_join(rows, nodes.select("node", "first"), ["node"], "row")


def _generate_candidates(
    documents: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return all rows with their ``row`` and ``node`` ids, and the candidate nodes with ``cells`` and ``text``."""
    texts = select_with_row_key(documents, "bigint(doc_id) AS doc_id", "text")
    signatures = texts.mapInArrow(
        partial(_compute_signatures, similarity=similarity),
        """_id bigint, _hash bigint, doc_id bigint, digest binary, n_shingles bigint,
        bands array<struct<band: bigint, name: bigint, n_blocks: bigint, difference: bigint>>""",
    )
    metrics = MetricsCollector()
    with_row_ids = with_columns(signatures, row="monotonically_increasing_id()")
    block_count_expr = "aggregate(bands.n_blocks, 0L, (sum, n) -> sum + n)"
    with_row_ids = materialize(
        metrics.watch(with_row_ids, n_rows="1", n_blocks=block_count_expr)
    )
    canonical_row_expr = "min(struct(doc_id IS NULL, _id, row)).row"
    with_node_ids = with_group_aggregates(
        with_row_ids, ["digest"], "row", node=canonical_row_expr, copies="count(*)"
    )
    rows = materialize(
        with_columns(with_node_ids, node="IF(n_shingles > 0, node, row)").drop("digest")
    )

    buckets = bucket_count(documents.sparkSession, metrics["n_blocks"])
    # Keep enough bits of the sketch id that at most one sketch in a thousand collides with another.
    holder_bytes = (metrics["n_rows"].bit_length() + 19) // 8
    packets = texts.sortWithinPartitions(*ROW_KEY).mapInArrow(
        partial(
            _emit_block_keys,
            similarity=similarity,
            buckets=buckets,
            holder_bytes=holder_bytes,
        ),
        PACKET_SCHEMA,
    )
    shared_keys = find_shared_keys(packets, between_holders=False)
    cells = materialize_and_clean_shuffle(
        _choose_cells(rows.filter("row = node"), shared_keys, holder_bytes)
    )
    return rows, materialize(
        bitmap_inner_join(cells, texts.drop("doc_id"), ROW_KEY)
        .dropDuplicates(ROW_KEY)
        .drop(*ROW_KEY)
    )


def _choose_cells(
    nodes: DataFrame, shared_keys: DataFrame, holder_bytes: int
) -> DataFrame:
    """Select the ``cells`` of each node's rarest blocks. Block counts include all ``copies`` of a node."""
    node_cols = [*ROW_KEY, "node", "n_shingles"]
    sketches = nodes.selectExpr(*node_cols, "copies", "inline(bands)")
    sketches = with_columns(sketches, holder=f"name & {_holder_mask(holder_bytes)}")
    ranked = with_columns(
        summarize(
            shared_keys,
            ["holder", "uses", "leader div 2 AS cell"],
            n_keys="sum(n_keys)",
        ),
        not_rarer="sum(n_keys) OVER (PARTITION BY holder ORDER BY uses DESC, cell DESC)",
    )
    selected = ranked.join(sketches, "holder").filter(
        "uses > copies AND n_blocks - not_rarer div copies <= difference"
    )
    # Sketches with this few blocks can be similar without sharing any, so each band has a fallback cell for them.
    sparse = sketches.filter("n_blocks <= difference").selectExpr(
        *node_cols, "-1 - band AS cell"
    )
    return summarize(
        selected.select(*node_cols, "cell").union(sparse),
        node_cols,
        cells="collect_set(cell)",
    )


def _build_cell_members(nodes: DataFrame, nodes_per_chunk: int) -> DataFrame:
    """Return one row per node and ``cell``, with the cell's minimum node (``anchor``) and number of ``chunks``."""
    exploded = nodes.selectExpr(
        "explode(cells) AS cell", "node", "node AS root", "n_shingles"
    )
    return with_group_aggregates(
        exploded,
        ["cell"],
        "node",
        having="size > 1",
        size="count(*)",
        anchor="min(node)",
        chunks=_chunk_count_expr("count(*)", "sum(n_shingles)", nodes_per_chunk),
    )


def _chunk_count_expr(node_count: str, shingle_count: str, nodes_per_chunk: int) -> str:
    return f"least({node_count}, ceil(greatest({node_count} / {nodes_per_chunk}, {shingle_count} / {_SHINGLES_PER_CHUNK})))"


def _find_components(
    nodes: DataFrame, similarity: SimilarityConfig, nodes_per_chunk: int
) -> DataFrame:
    """Find the similarity graph's connected components without comparing all pairs in large near-duplicate groups.

    The first pass compares nodes within each chunk and against the cell's anchor, which merges such groups.
    The second compares only the nodes outside a cell's largest component with the other chunks.
    """
    chunk_ids_expr = "IF(node = anchor, sequence(0L, chunks - 1), array(pmod(xxhash64(node, cell), chunks)))"
    chunked = _build_cell_members(nodes, nodes_per_chunk).selectExpr(
        "*", f"explode({chunk_ids_expr}) AS chunk"
    )
    labels = connected_components(
        _verify(with_columns(chunked, tile="xxhash64(cell, chunk)"), nodes, similarity)
    )

    members = _with_root(nodes, labels).selectExpr(
        "explode(cells) AS cell", "node", "root", "n_shingles"
    )
    unmerged_cells, n_unmerged = _find_unmerged_cells(members, nodes_per_chunk)
    if not n_unmerged:
        return labels
    members = materialize(
        _prune_dissimilar_members(
            salted_join(members, unmerged_cells, ["cell"], "node"), nodes, similarity
        )
    )
    component_sizes = summarize(
        members, ["cell", "root"], n="count(*)", shingles="sum(n_shingles)"
    )
    cell_stats = summarize(
        component_sizes,
        ["cell"],
        n="sum(n)",
        shingles="sum(shingles)",
        core="max(struct(n, shingles, root))",
    )
    chunk_counts = cell_stats.filter("n > core.n").selectExpr(
        "cell",
        "core.root AS core_root",
        f"{_chunk_count_expr('core.n', 'core.shingles', nodes_per_chunk)} AS core_chunks",
        f"{_chunk_count_expr('(n - core.n)', '(shingles - core.shingles)', nodes_per_chunk)} AS open_chunks",
    )
    chunk_id_expr = "IF(root = core_root, open_chunks + pmod(xxhash64(node), core_chunks), pmod(xxhash64(node), open_chunks))"
    pending_tiles = assign_tiles(
        salted_join(members, chunk_counts, ["cell"], "node"),
        chunk_id_expr,
        "open_chunks + core_chunks",
        "open_chunks",
    )
    return connected_components(_verify(pending_tiles, nodes, similarity).union(labels))


def _find_unmerged_cells(
    members: DataFrame, nodes_per_chunk: int
) -> tuple[DataFrame, int]:
    """Return the multi-chunk cells that still span multiple components, and their count."""
    num_chunks = _chunk_count_expr("count(*)", "sum(n_shingles)", nodes_per_chunk)
    cells = summarize(
        members, ["cell"], divided=f"{num_chunks} > 1 AND min(root) < max(root)"
    )
    return materialize_with_count(cells.filter("divided").select("cell"))


def _prune_dissimilar_members(
    members: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop members with too many unique shingles to be similar to any other member of their cell.

    This avoids comparing short, dissimilar texts that fall in the same cell because they share one long passage.
    """
    texts = nodes.join(members, "node", "left_semi").select("node", "text")
    shingles = texts.mapInArrow(
        partial(_emit_shingles, words=similarity.words),
        "shingle bigint, low bigint, high bigint",
    )
    node_ranges = summarize(shingles, ["shingle"], node="min(low)", last="max(high)")
    unique_counts = summarize(
        node_ranges.filter("node = last"), ["node"], n_own="count(*)"
    )
    slack_expr = f"n_shingles * {100 - similarity.percent} - coalesce(n_own, 0) * {100 + similarity.percent}"
    with_slack = with_columns(
        members.join(unique_counts, "node", "left"), slack=slack_expr
    )
    return (
        with_group_aggregates(with_slack, ["cell"], "node", most="max(slack)")
        .filter("slack + most >= 0")
        .select(members.columns)
    )


def _with_root(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    return with_columns(nodes.join(labels, "node", "left"), root="coalesce(root, node)")


def _verify(
    members: DataFrame,
    nodes: DataFrame,
    similarity: SimilarityConfig,
    spanning: bool = True,
) -> DataFrame:
    """Return the edges ``(a, b)`` in each ``tile``, or only a spanning forest over its roots if ``spanning`` is set."""
    return (
        summarize(members, ["node", "root"], tiles="collect_list(tile)")
        .join(nodes, "node")
        .selectExpr("explode(tiles) AS tile", "node", "root", "text")
        .repartition("tile")
        .sortWithinPartitions("tile", "node")
        .mapInArrow(
            partial(_link_tiles, similarity=similarity, spanning=spanning),
            "a bigint, b bigint",
        )
    )


def _sketch_id(digest: bytes, band: int) -> int:
    """Return the id of a shingle set's sketch in a band. A set belongs to at most two bands."""
    return int.from_bytes(digest) % 2**62 * 2 + band % 2


def _holder_mask(holder_bytes: int) -> int:
    """Return the mask for the sketch id bits shuffled with each block. Collisions only select extra blocks."""
    return 2 ** (8 * holder_bytes - 1) - 1


def _compute_signatures(batches: Batches, similarity: SimilarityConfig) -> Batches:
    bands_type = pa.list_(
        pa.struct(dict.fromkeys(("band", "name", "n_blocks", "difference"), pa.int64()))
    )
    for block in iter_text_blocks(batches):
        doc_shingles = shingle_sets(block["text"], similarity.words)
        digests = [xxhash.xxh3_128_digest(shingles) for shingles in doc_shingles]
        bands = [
            [
                (
                    band,
                    _sketch_id(digest, band),
                    len(compute_block_keys(shingles, band)),
                    max_difference,
                )
                for band, max_difference in similarity.bands(len(shingles)).items()
            ]
            for shingles, digest in zip(doc_shingles, digests)
        ]
        yield pa.record_batch(
            {
                **{name: block[name] for name in (*ROW_KEY, "doc_id")},
                "digest": pa.array(digests, pa.binary()),
                "n_shingles": pa.array(map(len, doc_shingles), pa.int64()),
                "bands": pa.array(bands, bands_type),
            }
        )


def _emit_block_keys(
    batches: Batches, similarity: SimilarityConfig, buckets: int, holder_bytes: int
) -> Batches:
    def iter_entries() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for block in iter_text_blocks(batches):
            for shingles in shingle_sets(block["text"], similarity.words):
                for band in similarity.bands(len(shingles)):
                    keys = compute_block_keys(shingles, band)
                    sketch_id = _sketch_id(xxhash.xxh3_128_digest(shingles), band)
                    yield keys, np.full(
                        len(keys), sketch_id & _holder_mask(holder_bytes)
                    )

    return pack_keys(iter_entries(), buckets, holder_bytes)


def _emit_shingles(batches: Batches, words: int) -> Batches:
    """Yield each distinct shingle in a text block with the minimum and maximum node that contain it."""
    for block in iter_text_blocks(batches):
        doc_shingles = shingle_sets(block["text"], words)
        nodes = np.repeat(block["node"].to_numpy(), list(map(len, doc_shingles)))
        postings = pa.table(
            {"shingle": np.concatenate(doc_shingles).view(np.int64), "node": nodes}
        )
        node_ranges = postings.group_by("shingle", use_threads=False).aggregate(
            [("node", "min"), ("node", "max")]
        )
        yield from node_ranges.rename_columns(["shingle", "low", "high"]).to_batches()


def _link_tiles(
    batches: Batches, similarity: SimilarityConfig, spanning: bool
) -> Batches:
    for block in iter_group_blocks(batches, "tile"):
        doc_shingles = [
            shingles
            for text_block in iter_text_blocks([block])
            for shingles in shingle_sets(text_block["text"], similarity.words)
        ]
        labels = block["root"].to_numpy()
        edges = [
            edge
            for tile in iter_runs(block["tile"].to_numpy())
            for edge in _link_tile(
                labels[tile].copy(), doc_shingles[tile], similarity, spanning
            )
        ]
        yield pa.record_batch(
            list(np.array(edges, np.int64).reshape(-1, 2).T), names=["a", "b"]
        )


def _link_tile(
    labels: np.ndarray,
    doc_shingles: list[np.ndarray],
    similarity: SimilarityConfig,
    spanning: bool,
) -> Iterator[tuple[int, int]]:
    sketches = fold_sketches(doc_shingles)
    sizes = np.array([len(shingles) for shingles in doc_shingles])
    for i in range(len(doc_shingles) - 1):
        candidates = i + 1 + np.flatnonzero(labels[i + 1 :] != labels[i])
        hamming_distances = np.bitwise_count(sketches[candidates] ^ sketches[i]).sum(
            axis=1
        )
        for j in candidates[
            hamming_distances <= similarity.max_difference(sizes[candidates] + sizes[i])
        ].tolist():
            if labels[i] != labels[j] and similarity.holds(
                doc_shingles[i], doc_shingles[j]
            ):
                min_label, max_label = sorted((labels[i], labels[j]))
                yield min_label, max_label
                if spanning:
                    labels[labels == max_label] = min_label
