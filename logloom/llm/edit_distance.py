"""Line-level helpers for edit-distance joins: segment keys (Li et al., 2011) and candidate verification."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from logloom.llm.arrays import GOLDEN_RATIO_64, mix64, lengths_to_offsets


def segment_keys(lines: Sequence[str], max_edits: int) -> tuple[np.ndarray, ...]:
    """Return hashed segment keys, their line indices, and flags that are true for probes and false for index entries.

    Each line is indexed by its length and each of its ``max_edits + 1`` evenly sized segments, at least one of
    which must be unaffected by the edits. It probes for lines of equal or shorter length, using only the
    substrings where the first unedited segment can occur. For any two lines within ``max_edits``, one therefore
    has an index entry that matches a key of the other.
    """
    code_points, offsets = _code_points(lines)
    lengths = np.diff(offsets)
    n_segments = max_edits + 1
    # Polynomial hash: each substring's sum is scaled to the same power, making the hash position-independent.
    powers = np.cumprod(np.full(len(code_points) + 1, GOLDEN_RATIO_64))
    prefix_sums = np.zeros(len(code_points) + 1, np.uint64)
    np.cumsum(code_points * powers[:-1], out=prefix_sums[1:])
    inverse_scale = np.uint64(pow(int(GOLDEN_RATIO_64), -len(code_points), 2**64))

    entries = []
    for length_diff in range(n_segments):
        line_indices = np.flatnonzero(lengths >= length_diff)
        indexed_lengths = lengths[line_indices] - length_diff
        for segment in range(n_segments):
            start, end = (
                indexed_lengths * segment // n_segments,
                indexed_lengths * (segment + 1) // n_segments,
            )
            segment_seeds = mix64(
                (indexed_lengths * n_segments + segment + 1).astype(np.uint64)
            )
            remaining_edits = max_edits - segment
            for shift in range(
                max(-segment, length_diff - remaining_edits),
                min(segment, length_diff + remaining_edits) + 1,
            ):
                in_bounds = (start + shift >= 0) & (
                    end + shift <= lengths[line_indices]
                )
                low, high = (
                    (offsets[line_indices] + bound + shift)[in_bounds]
                    for bound in (start, end)
                )
                hashes = (
                    (prefix_sums[high] - prefix_sums[low])
                    * powers[len(code_points) - low]
                    * inverse_scale
                )
                entries.append(
                    (
                        hashes + segment_seeds[in_bounds],
                        line_indices[in_bounds],
                        np.full(len(low), bool(length_diff or shift)),
                    )
                )
    return tuple(map(np.concatenate, zip(*entries)))


def bigram_sketches(lines: Sequence[str]) -> np.ndarray:
    """Return a 64-bit sketch per line. Each character bigram flips one bit, so an edit flips at most four."""
    code_points, offsets = _code_points([f"\n{line}" for line in lines])
    bigrams = code_points.astype(np.uint64) << 21 | np.roll(code_points, -1)
    return np.bitwise_xor.reduceat(
        np.uint64(1) << (bigrams * GOLDEN_RATIO_64 >> 58), offsets[:-1]
    )


def within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    """Return whether the Levenshtein distance is at most ``max_edits``.

    Uses Hyyrö's (2003) banded bit-parallel algorithm. Bit ``b`` represents the row ``b - max_edits`` below the
    main diagonal, so the band moves down one row per character of ``right``. Values along the diagonal that ends
    in the last cell never decrease, which allows an early exit.
    """
    distance = abs(len(left) - len(right))
    if distance > max_edits:
        return False
    band_mask = 2 ** (2 * max_edits + 1) - 1
    last_diagonal = 1 << max_edits + len(left) - len(right)
    vertical_neg = 2**max_edits - 1
    vertical_pos = band_mask ^ vertical_neg
    padded_left = [None] * max_edits + list(left)
    for column, right_char in enumerate(right):
        match_mask = 0
        for bit, left_char in enumerate(
            padded_left[column : column + 2 * max_edits + 1]
        ):
            if left_char == right_char:
                match_mask |= 1 << bit
        diagonal_zero = (
            (((match_mask & vertical_pos) + vertical_pos) ^ vertical_pos)
            | match_mask
            | vertical_neg
        ) & band_mask
        distance += not diagonal_zero & last_diagonal
        if distance > max_edits:
            return False
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = diagonal_zero & vertical_pos
        vertical_pos = (
            horizontal_neg | ~(diagonal_zero >> 1 | horizontal_pos)
        ) & band_mask
        vertical_neg = diagonal_zero >> 1 & horizontal_pos
    return True


def _code_points(lines: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.fromiter(map(len, lines), np.int64, len(lines))
    return np.frombuffer("".join(lines).encode("utf-32-le"), "<u4"), lengths_to_offsets(
        lengths
    )
