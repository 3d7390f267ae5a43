"""Encode batches of text as token ids using a ``tokenizers`` definition file."""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from logloom.llm.arrays import TextBuffer, binary_array, lengths_to_offsets

# Pre-tokenization pattern that a byte-level tokenizer applies before BPE merges.
_BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# UTF-8 lead bytes of all whitespace characters.
_WHITESPACE_LEAD_BYTES = (*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3)

_LONG_WORD_BYTES = 256


class Encoder:
    """Batch encoder that returns the same ids as ``Tokenizer.encode`` with ``add_special_tokens=False``.

    Plain byte-level BPE always starts a new token at a space preceding a word. For such tokenizers, each distinct
    word in a batch is encoded once. Ordinary words take a fast path through ``tiktoken``, which is several times
    faster with the same vocabulary.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._added = [token["content"].encode() for token in config["added_tokens"]]
        self._merger = None
        if _is_plain_byte_level(config):
            ranks = _byte_ranks(config["model"]["vocab"])
            self._merger = tiktoken.Encoding(
                "bpe",
                pat_str=_BYTE_LEVEL_SPLIT,
                mergeable_ranks=ranks,
                special_tokens={},
            )
            self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int32)
            self._token_bytes[list(ranks.values())] = list(map(len, ranks))
            self._opens_word = ~np.isin(
                np.arange(256),
                [*_WHITESPACE_LEAD_BYTES, *(token[0] for token in self._added)],
            )

    def encode(self, column: pa.Array) -> pa.ListArray:
        """Return the uint32 token ids of each text, treating null as empty."""
        if self._merger is None:
            return self._encode_each(column.fill_null(""))
        texts = TextBuffer.of(column)
        spaces = np.flatnonzero(texts.data == 0x20)
        is_boundary = np.zeros(len(texts.data), bool)
        is_boundary[spaces[self._opens_word[texts.data[spaces + 1]]]] = is_boundary[
            texts.offsets
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        words = binary_array(texts.data, boundaries).dictionary_encode()
        encoded = self._encode_words(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            encoded.offsets.take(np.searchsorted(boundaries, texts.offsets)),
            encoded.values,
        )

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return pa.array((encoding.ids for encoding in encodings), pa.list_(pa.uint32()))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = TextBuffer.of(words)
        fast_path = (data[offsets[:-1]] == 0x20) & self._opens_word[
            data[offsets[:-1] + 1]
        ]
        fast_path &= (np.diff(offsets) > 1) & (np.diff(offsets) <= _LONG_WORD_BYTES)
        for token in self._added:
            fast_path &= ~pc.match_substring(words, token).to_numpy(
                zero_copy_only=False
            )
        # Concatenating fast-path words preserves their token boundaries, so one call encodes them all.
        joined = TextBuffer.of(words.filter(fast_path), 0)
        ids = self._merger.encode_to_numpy(
            joined.data.tobytes().decode(), disallowed_special=()
        )
        id_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), joined.offsets
        )
        encoded = [
            pa.ListArray.from_arrays(id_offsets, ids),
            self._encode_each(words.filter(~fast_path).cast(pa.string())),
        ]
        indices = (
            np.where(
                fast_path, np.cumsum(fast_path), fast_path.sum() + np.cumsum(~fast_path)
            )
            - 1
        )
        return pa.concat_arrays(encoded).take(indices)


def _is_plain_byte_level(config: dict) -> bool:
    """Check for byte-level BPE with the standard split pattern, no text preprocessing and merges in token id order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        config["normalizer"]
        or (pre_tokenizer.get("type"), pre_tokenizer.get("use_regex"))
        != ("ByteLevel", True)
        or pre_tokenizer["add_prefix_space"]
        or model.get("type") != "BPE"
        or any(model.get(option) for option in unsupported_options)
        or any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or " " in token["content"]
            for token in config["added_tokens"]
        )
    ):
        return False
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return merged_ids == sorted(set(merged_ids))


def _byte_ranks(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """Map each token's raw bytes to its rank.

    The vocabulary represents printable bytes as themselves and all other bytes as code points starting at 256.
    """
    non_printable = (
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    )
    byte_decoder = dict(enumerate(non_printable, 256))
    return {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in vocabulary.items()
    }
