"""Word shingles and their parity sketches.

A sketch has one bit per 64-bit hash value, and each shingle flips its bit. Shingles shared by two sets cancel
in the XOR of their sketches, so the Hamming distance is a lower bound on the symmetric difference. The bound
still holds when the sketch is compressed by XOR, which is done in two ways:

- *Blocks* are equal-width bit ranges, each summarized as the XOR of its set positions. Sets that
  differ in ``d`` shingles differ in at most ``d`` blocks, so at least one of any ``d + 1`` blocks matches.
- *Folding* XORs the bits into a short array, giving a cheap bound for a single pair.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from logloom.llm.arrays import (
    GOLDEN_RATIO_64,
    TextBuffer,
    is_new,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

_MIN_BLOCKS = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts are similar if the Jaccard similarity of their ``words``-word shingles is at least ``percent``."""

    words: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.words < 1 or not 70 <= self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and blocks only tell texts apart from 70 to 100 percent"
            )

    def holds(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether two non-empty shingle sets meet the Jaccard similarity threshold."""
        union_size = int(is_new(np.sort(np.concatenate([left, right]))).sum())
        return 100 * (len(left) + len(right) - union_size) >= self.percent * union_size

    def max_difference(self, total_size):
        """Return the maximum symmetric difference of two similar sets whose sizes sum to ``total_size``."""
        return total_size * (100 - self.percent) // (100 + self.percent)

    def bands(self, size: int) -> dict[int, int]:
        """Map each size band in which a set can match to the maximum symmetric difference of a match there.

        Band ``b`` covers sizes up to ``2**b``, and a pair is compared in the band of its larger set.
        """
        max_match_size = size * 100 // self.percent
        bands = (
            range((size - 1).bit_length(), (max_match_size - 1).bit_length() + 1)
            if size
            else ()
        )
        return {
            band: self.max_difference(size + min(max_match_size, 2**band))
            for band in bands
        }


def shingle_sets(column: pa.Array, words: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles, after ASCII lowercasing.

    A text with fewer than ``words`` words yields a single shingle. A text with no words yields none.
    """
    hashes, word_offsets = _word_hashes(TextBuffer.of(pc.ascii_lower(column)))
    remaining = np.repeat(word_offsets[1:], np.diff(word_offsets)) - np.arange(
        len(hashes)
    )
    shingles = hashes.copy()
    for step in range(1, words):
        shingles *= GOLDEN_RATIO_64
        shingles[:-step] += hashes[step:] * (remaining[:-step] > step)
    shingles = mix64(shingles)
    sets = []
    for start, end in pairwise(word_offsets.tolist()):
        sorted_shingles = np.sort(
            shingles[start : max(end - words + 1, min(start + 1, end))]
        )
        sets.append(sorted_shingles[is_new(sorted_shingles)])
    return sets


def compute_block_keys(shingles: np.ndarray, band: int) -> np.ndarray:
    """Return a key for each non-empty block of a set's sketch. The band determines the number of blocks."""
    num_blocks = max(2**band // 2, _MIN_BLOCKS)
    block_starts = np.flatnonzero(
        is_new((shingles >> 32) * np.uint64(num_blocks) >> 32)
    )
    return (
        np.bitwise_xor.reduceat(shingles, block_starts) + np.uint64(band)
    ) * GOLDEN_RATIO_64


def fold_sketches(sets: list[np.ndarray]) -> np.ndarray:
    """Return a matrix with one sketch per row, folded to two bits per shingle of the largest set."""
    sizes = [len(shingles) for shingles in sets]
    sketches = np.zeros((len(sets), max(sizes) // 32 + 1), np.uint64)
    shingles = np.concatenate(sets)
    rows = np.repeat(np.arange(len(sets)), sizes)
    columns = ((shingles >> 32) * np.uint64(sketches.shape[1]) >> 32).astype(np.int64)
    np.bitwise_xor.at(
        sketches.reshape(-1),
        rows * sketches.shape[1] + columns,
        np.uint64(1) << (shingles & 63),
    )
    return sketches


def _word_hashes(texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word and the index of each text's first word."""
    in_word = (texts.data != 0x20) & ((texts.data < 0x09) | (texts.data > 0x0D))
    in_word[texts.offsets[-1] :] = False
    is_continuation = np.roll(in_word, 1) & in_word
    is_continuation[texts.offsets] = False
    starts = np.flatnonzero(in_word & ~is_continuation)
    lengths = np.flatnonzero(in_word & ~np.roll(is_continuation, -1)) + 1 - starts

    def read_chunks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        return texts.octets()[positions] << (
            64 - 8 * np.minimum(remaining_bytes, 8)
        ).astype(np.uint64)

    hashes = mix64(read_chunks(starts, lengths)) + lengths.astype(np.uint64)
    long_words = np.flatnonzero(lengths > 8)
    num_extra_chunks = (lengths[long_words] - 1) // 8
    offsets = 8 * concat_ranges(1, num_extra_chunks)
    word_indices = np.repeat(long_words, num_extra_chunks)
    chunk_hashes = mix64(
        mix64(
            read_chunks(starts[word_indices] + offsets, lengths[word_indices] - offsets)
        )
        + offsets.astype(np.uint64)
    )
    hashes[long_words] += np.add.reduceat(
        chunk_hashes, lengths_to_offsets(num_extra_chunks)[:-1]
    )
    return mix64(hashes), np.searchsorted(starts, texts.offsets)
