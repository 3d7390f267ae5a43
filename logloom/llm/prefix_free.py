"""Prefix-free parsing (Boucher et al., 2019) and suffix sorting based on it.

A *trigger* is a window whose minimum rolling hash is at its first or last position. This depends only on
the window's bytes and, unlike a test modulo a prime, bounds the gap between consecutive triggers (Edgar,
2021). A *phrase* runs from the start of one trigger to the end of the next. No phrase suffix longer
than a trigger is a proper prefix of another. Text suffixes can therefore be sorted by their phrase suffixes,
with ties broken by the sequence of phrases that follows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from logloom.llm.arrays import GOLDEN_RATIO_64, TextBuffer, is_new, mix64

# The rolling hash reads this many bytes as an integer and multiplies it by a constant.
NGRAM_BYTES = 8


class Phrases(NamedTuple):
    """Parallel arrays of each phrase's text index, start position, and closing trigger position."""

    owners: np.ndarray
    starts: np.ndarray
    triggers: np.ndarray


class Suffixes(NamedTuple):
    """Sorted suffixes: text index, offset within the text, and whether the prefix matches the previous suffix's."""

    owners: np.ndarray
    offsets: np.ndarray
    like_previous: np.ndarray


def trigger_width(depth: int) -> int:
    """Return the maximum trigger width for which no phrase exceeds ``depth`` bytes."""
    return (depth + NGRAM_BYTES) // 2


def find_triggers(texts: TextBuffer, width: int) -> np.ndarray:
    """Return the positions of triggers that lie within a single text and start after its first byte."""
    if texts.offsets[-1] < width:
        return np.empty(0, np.int64)
    hashes = (texts.octets()[: 1 - NGRAM_BYTES] * GOLDEN_RATIO_64 >> 32).astype(
        np.uint32
    )
    hashes_per_window = width - NGRAM_BYTES + 1
    rolling_min, span = hashes, 1
    while span < hashes_per_window:
        step = min(span, hashes_per_window - span)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        span = span + step
    candidates = np.flatnonzero(
        (rolling_min == hashes[: len(rolling_min)])
        | (rolling_min == hashes[hashes_per_window - 1 :])
    )
    text_indices = texts.owners(candidates)
    return candidates[
        (candidates > texts.offsets[text_indices])
        & (candidates + width <= texts.offsets[text_indices + 1])
    ]


def find_phrases(texts: TextBuffer, depth: int) -> Phrases:
    """Return the phrases in which a ``depth``-byte substring starts. It always contains the full closing trigger."""
    triggers = find_triggers(texts, trigger_width(depth))
    text_indices = texts.owners(triggers)
    starts = np.where(
        is_new(text_indices), texts.offsets[text_indices], np.roll(triggers, 1)
    )
    in_bounds = starts + depth <= texts.offsets[text_indices + 1]
    return Phrases(text_indices[in_bounds], starts[in_bounds], triggers[in_bounds])


def trigger_hashes(texts: TextBuffer, triggers: np.ndarray, width: int) -> np.ndarray:
    """Return a signed 64-bit hash over all bytes of each trigger."""
    octets = texts.octets()
    hashes = np.zeros(len(triggers), np.uint64)
    for offset in (*range(0, width - NGRAM_BYTES, NGRAM_BYTES), width - NGRAM_BYTES):
        hashes = mix64(hashes ^ octets[triggers + offset])
    return hashes.view(np.int64)


def sorted_suffixes(texts: TextBuffer, depth: int) -> Iterator[Suffixes]:
    """Sort the suffixes of at least ``depth`` bytes that start in the first phrase of a text.

    Every text must contain a trigger. Phrase suffixes of different lengths differ within ``depth`` bytes, so
    each length is sorted and yielded separately. ``like_previous`` compares the first ``depth`` bytes.
    """
    width = trigger_width(depth)
    dictionary, parse, starts = _parse_phrases(texts, width)
    parse_offsets = np.searchsorted(starts, texts.offsets)
    first_phrases = parse_offsets[:-1]

    parse_order = np.argsort(
        _parse_suffix_ranks(parse, parse_offsets)[first_phrases + 1]
    )
    first_phrases = first_phrases[parse_order]
    triggers = starts[first_phrases + 1]
    head_lengths = triggers - starts[first_phrases]
    tail_lengths = texts.offsets[parse_order + 1] - triggers
    lcp = _common_prefix_lengths(texts, triggers, tail_lengths, depth)

    unique_phrases, phrase_indices = np.unique(
        parse[first_phrases], return_inverse=True
    )
    for lead_bytes, ranks in _dictionary_suffix_ranks(
        TextBuffer.of(dictionary.take(unique_phrases), width), width
    ):
        selected = np.flatnonzero(
            (head_lengths >= lead_bytes) & (lead_bytes + tail_lengths >= depth)
        )
        # A stable sort keeps equal phrase suffixes in parse order.
        selected = selected[np.argsort(ranks[phrase_indices[selected]], kind="stable")]
        tail_groups = np.cumsum(lead_bytes + lcp < depth)
        differs = is_new(ranks[phrase_indices[selected]]) | is_new(
            tail_groups[selected]
        )
        yield Suffixes(
            parse_order[selected], head_lengths[selected] - lead_bytes, ~differs
        )


def _dense_ranks(strings: pa.Array) -> np.ndarray:
    return pc.rank(strings, tiebreaker="dense").to_numpy().astype(np.int64) - 1


def _parse_phrases(
    texts: TextBuffer, width: int
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the sorted phrase dictionary, the texts encoded as dictionary ranks, and the phrase start positions."""
    starts = np.sort(np.concatenate([texts.offsets[:-1], find_triggers(texts, width)]))
    ends = np.minimum(
        np.append(starts[1:], texts.offsets[-1]) + width,
        texts.offsets[texts.owners(starts) + 1],
    )
    phrases = texts.excerpts(starts, ends).dictionary_encode()
    ranks = _dense_ranks(phrases.dictionary)
    return (
        phrases.dictionary.take(np.argsort(ranks)),
        ranks[phrases.indices.to_numpy()],
        starts,
    )


def _parse_suffix_ranks(parse: np.ndarray, parse_offsets: np.ndarray) -> np.ndarray:
    """Compute the inverse suffix array of the parse by prefix doubling. Suffixes stop at text boundaries."""
    lengths = np.diff(parse_offsets)
    remaining = np.repeat(parse_offsets[1:], lengths) - np.arange(len(parse))
    ranks, prefix_length = parse, 1
    while prefix_length < lengths.max():
        next_ranks = np.where(
            remaining > prefix_length, np.roll(ranks, -prefix_length) + 1, 0
        )
        ranks = np.unique(ranks * (len(parse) + 1) + next_ranks, return_inverse=True)[1]
        prefix_length = 2 * prefix_length
    return ranks


def _dictionary_suffix_ranks(
    phrases: TextBuffer, width: int
) -> Iterator[tuple[int, np.ndarray]]:
    """For ``lead_bytes`` = 1, 2, ..., rank phrases by the suffix starting that far before their closing trigger.

    The ranks for each length are induced from the previous ones by prepending one byte.
    """
    triggers = phrases.offsets[1:] - width
    head_lengths = triggers - phrases.offsets[:-1]
    ranks = _dense_ranks(phrases.excerpts(triggers, triggers + width))
    for lead_bytes in range(1, int(head_lengths.max()) + 1):
        eligible = np.flatnonzero(head_lengths >= lead_bytes)
        sort_keys = (
            phrases.data[triggers[eligible] - lead_bytes].astype(np.int64) * len(ranks)
            + ranks[eligible]
        )
        ranks[eligible] = np.unique(sort_keys, return_inverse=True)[1]
        yield lead_bytes, ranks


def _common_prefix_lengths(
    texts: TextBuffer, starts: np.ndarray, lengths: np.ndarray, limit: int
) -> np.ndarray:
    """Return each substring's longest common prefix (LCP) length with the previous one.

    All substrings must be shorter than ``limit`` bytes.
    """
    rows = texts.windows(starts, limit)
    mismatches = rows[1:] != rows[:-1]
    mismatches[:, -1] = True
    return np.append(
        0, np.minimum(mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1]))
    )
