"""Homomorphic fingerprints of a text's paragraphs, based on the lattice hash of Bellare and Micciancio (1997).

Each paragraph is hashed to a vector of 64 lanes, and a text's fingerprint is the hex-encoded sum of its vectors
modulo 2**32. It therefore depends on paragraph counts but not on their order, and can be updated incrementally
from just the old fingerprint and the inserted or deleted paragraph.

Each lane of a paragraph has 16 hash bits followed by 16 bits that hold +1 or -1. The upper halves distinguish
different texts. The lower halves sum to a random projection of the paragraph counts, which ``estimate_similarity``
uses to estimate the overlap between two texts. The hash is not cryptographically secure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from logloom.functions.sql import let, literals
from logloom.llm.corpus import ROW_KEY, WORD_PATTERN, select_with_row_key
from logloom.operators.frames import summarize, with_columns

NUM_LANES = 64

_MODULUS = 2**32
_HALF_WIDTH_MODULUS = 2**16
_HEX_DIGITS_PER_LANE = 8
_LANE_INDICES = f"sequence(0, {NUM_LANES - 1})"
_SLICES_PER_PARTITION = 8


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the text's ``fingerprint`` for each input row.

    Null, empty and blank texts have an all-zero fingerprint, and long texts are not truncated. Ids may be null
    or duplicated, extra columns are ignored, and empty input returns no rows.
    """
    return documents.selectExpr("doc_id", f"{fingerprint('text')} AS fingerprint")


def compare_neighbours(documents: DataFrame) -> DataFrame:
    """Estimate each document's similarity to the next one in descending id order.

    Returns ``doc_id``, ``text``, ``fingerprint``, ``next_text`` and the similarity ``near_next`` for each input row.
    The order wraps around from the lowest id to the highest. Null ids rank highest, ties are broken by hash, and
    null texts are returned as empty strings. Other edge cases are handled as in ``fingerprint_documents``.
    """
    partitioned = _assign_range_slices(
        select_with_row_key(documents, "doc_id", "coalesce(text, '') AS text")
    ).repartition("slice")
    paired = with_columns(
        with_columns(partitioned, fingerprint=fingerprint("text")),
        next=f"lag(struct(text, fingerprint)) OVER (PARTITION BY slice ORDER BY visiting DESC, {', '.join(ROW_KEY)})",
    )
    similarity = estimate_similarity("fingerprint", "next.fingerprint")
    return paired.filter("visiting = 0").selectExpr(
        "doc_id",
        "text",
        "fingerprint",
        "next.text AS next_text",
        f"{similarity} AS near_next",
    )


def compare_edits(revisions: DataFrame) -> DataFrame:
    """Estimate the similarity of an ``edited`` text to the original, using only the original's ``fingerprint``.

    Adds or replaces ``edited_fingerprint`` and the similarity ``near_edited``. Null texts are treated as empty.
    """
    fingerprinted = with_columns(revisions, edited_fingerprint=fingerprint("edited"))
    return with_columns(
        fingerprinted,
        near_edited=estimate_similarity("fingerprint", "edited_fingerprint"),
    )


def update_fingerprints(fingerprints: DataFrame, changes: DataFrame) -> DataFrame:
    """Incrementally update rows of ``doc_id`` and ``fingerprint`` without reading the full texts.

    Each change has a ``doc_id`` and the ``inserted`` and ``deleted`` paragraphs as nullable strings. A document
    may have any number of changes in any order; they are pre-aggregated before the shuffle and applied to every
    row with that id. Changes with null or unknown ids are ignored.
    """
    deltas = changes.selectExpr(
        "doc_id",
        f"zip_with({_fingerprint_vector('inserted')}, {_fingerprint_vector('deleted')}, (plus, minus) -> plus - minus) AS lanes",
    )
    lane_sums = ", ".join(
        f"bigint(sum(decimal(lanes[{lane}] % {_MODULUS})) % {_MODULUS})"
        for lane in range(NUM_LANES)
    )
    net_deltas = summarize(deltas, ["doc_id"], change=f"array({lane_sums})")
    updated = _vector_to_hex(
        f"zip_with({_hex_to_vector('fingerprint')}, change, (old, added) -> old + added)"
    )
    joined = fingerprints.select("doc_id", "fingerprint").join(
        net_deltas, "doc_id", "left"
    )
    return joined.selectExpr(
        "doc_id", f"coalesce({updated}, fingerprint) AS fingerprint"
    )


def fingerprint(text: str) -> str:
    """Return a SQL expression for the fingerprint of ``text``, treating each non-blank line as a paragraph."""
    return _vector_to_hex(_fingerprint_vector(text))


def estimate_similarity(left: str, right: str) -> str:
    """Return a SQL expression that estimates the fraction of shared paragraphs (0 to 1) from two fingerprints.

    The estimate is the Tanimoto coefficient of the projections. It is exactly 1 for equal fingerprints and
    otherwise has an error of about 0.07.
    """
    dot = "aggregate(zip_with(pair[{}], pair[{}], (a, b) -> a * b), 0L, (sum, term) -> sum + term)".format
    to_signed = f"lane -> pmod(lane + {_HALF_WIDTH_MODULUS // 2}, {_HALF_WIDTH_MODULUS}) - {_HALF_WIDTH_MODULUS // 2}"
    projections = f"transform(array({left}, {right}), digits -> transform({_hex_to_vector('digits')}, {to_signed}))"
    tanimoto = let(
        "common", dot(0, 1), f"try_divide(common, {dot(0, 0)} + {dot(1, 1)} - common)"
    )
    return (
        f"IF({left} = {right}, 1D, greatest(0D, {let('pair', projections, tanimoto)}))"
    )


def _assign_range_slices(df: DataFrame) -> DataFrame:
    """Assign each row a ``slice`` by evenly spaced id quantiles, with a fixed number of slices per shuffle partition.

    Boundary rows are replicated into the next slice (the last wraps around to the first) and flagged as
    ``visiting``, so the texts only need one shuffle.
    """
    n_slices = _SLICES_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    quantiles = literals(i / n_slices for i in range(1, n_slices))
    bounds = df.selectExpr(
        f"array_union(percentile_approx(_id, array({quantiles})), array(max(_id)))"
    ).first()[0] or [0]
    bounds_array = f"array({', '.join(f'{bound}L' for bound in bounds)})"
    search_steps = literals(
        2**power for power in range(len(bounds).bit_length(), -1, -1)
    )
    slice_index = f"aggregate(array({search_steps}), 0, (at, step) -> IF(get({bounds_array}, at + step - 1) < _id, at + step, at))"
    replicated = with_columns(df, home=slice_index).selectExpr(
        "*", f"explode(sequence(0, int({bounds_array}[home] = _id))) visiting"
    )
    return with_columns(replicated, slice=f"(home + visiting) % {len(bounds)}")


def _fingerprint_vector(text: str) -> str:
    paragraphs = rf"filter(split(coalesce({text}, ''), '\n'), paragraph -> paragraph RLIKE {WORD_PATTERN})"
    seeds = f"transform({paragraphs}, paragraph -> unhex(sha2(paragraph, 256)))"
    # The mask keeps the upper 16 bits and the bit with value 2, so subtracting 1 leaves +1 or -1 in the lower half.
    term = f"(xxhash64(lane, seed) & {_MODULUS - _HALF_WIDTH_MODULUS + 2}) - 1"
    return let(
        "seeds",
        seeds,
        f"transform({_LANE_INDICES}, lane -> aggregate(seeds, 0L, (sum, seed) -> sum + {term}))",
    )


def _vector_to_hex(vector: str) -> str:
    return f"lower(array_join(transform({vector}, lane -> lpad(hex(pmod(lane, {_MODULUS})), {_HEX_DIGITS_PER_LANE}, '0')), ''))"


def _hex_to_vector(hex_digits: str) -> str:
    return f"transform({_LANE_INDICES}, n -> bigint(conv(substring({hex_digits}, {_HEX_DIGITS_PER_LANE} * n + 1, {_HEX_DIGITS_PER_LANE}), 16, 10)))"
