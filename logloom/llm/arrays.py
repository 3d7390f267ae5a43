"""Array helpers for code that runs inside tasks, on blocks of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# 2**64 divided by the golden ratio, the usual multiplier for hashing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


class TextBuffer(NamedTuple):
    """Texts laid end to end. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``, and zero bytes follow the last."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, padding: int = 8) -> TextBuffer:
        """The UTF-8 bytes of a string or binary column; null is empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        offsets = np.frombuffer(column.buffers()[1], np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ]
        return cls(
            np.concatenate([data, np.zeros(padding, np.uint8)]), offsets - offsets[0]
        )

    def octets(self) -> np.ndarray:
        """For each position, the eight bytes that start there, as one little-endian number."""
        return np.ndarray(int(self.offsets[-1]), "<u8", self.data, strides=(1,))

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """The number of the text in which each position lies."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def windows(self, starts: np.ndarray, width: int) -> np.ndarray:
        """A matrix of the ``width`` bytes from each start. The padding must be at least as wide."""
        return np.lib.stride_tricks.sliding_window_view(self.data, width)[starts]

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Copies of short stretches, which may overlap. The padding must be as wide as the longest."""
        lengths = ends - starts
        width = int(lengths.max(initial=1))
        return binary_array(
            self.windows(starts, width)[np.arange(width) < lengths[:, None]],
            lengths_to_offsets(lengths),
        )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The stretches of ``data`` between consecutive byte offsets, without a copy."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one."""
    values = (values ^ (values >> 32)) * GOLDEN_RATIO_64
    values = (values ^ (values >> 29)) * GOLDEN_RATIO_64
    return values ^ (values >> 32)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Zero, followed by the running sums of the lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The numbers ``start``, ``start + 1``, ... of every range, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_new(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    return new


def iter_runs(values: np.ndarray) -> Iterator[slice]:
    """The runs of equal values."""
    return (
        slice(*bounds)
        for bounds in pairwise([*np.flatnonzero(is_new(values)).tolist(), len(values)])
    )


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = 2**19, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Cut batches into blocks that hold at most ``block_bytes`` of ``column``, plus one row."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for rows in iter_runs(lengths_to_offsets(lengths)[:-1] // block_bytes):
            yield batch[rows]


def iter_group_blocks(
    batches: Iterable[pa.RecordBatch], column: str, block_bytes: int = 2**22
) -> Iterator[pa.RecordBatch]:
    """Re-cut batches that are sorted by ``column`` into blocks of about ``block_bytes`` that split no group."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch[column].to_numpy()
        new = is_new(values)
        new[0] = bool(held) and held[-1][column][-1].as_py() != values[0]
        borders = np.flatnonzero(new)
        start = 0
        for cut in borders[
            is_new(borders * batch.nbytes // (batch.num_rows * block_bytes))
        ].tolist():
            yield pa.concat_batches([*held, batch[start:cut]])
            held, start = [], cut
        held.append(batch[start:])
    if held:
        yield pa.concat_batches(held)
