"""Vectorized word tokenization and hashing for batches of texts."""

import re
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from raisebook.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    sizes_to_parent_indices,
    concat_ranges,
)

SPACE = 0x20

# The increment and the two multipliers of SplitMix64.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_BLOCK_BYTES = 8


def make_translation_table(separator_pattern: bytes, *, lower: bool = False) -> bytes:
    """Build a byte table that maps ASCII separators to spaces and optionally lowercases A-Z."""
    table = re.sub(separator_pattern, b" ", bytes(range(256)))
    return table.lower() if lower else table


WHITESPACE_TABLE = make_translation_table(rb"[\x09-\x0D]")
WHITESPACE_LOWER_TABLE = make_translation_table(rb"[\x09-\x0D]", lower=True)
ALPHANUMERIC_LOWER_TABLE = make_translation_table(
    rb"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]", lower=True
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _HASH_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _HASH_MULTIPLIERS[1]
    values ^= values >> 31
    return values


@dataclass(frozen=True)
class Words:
    """Tokenized texts. Word `i` is `data[starts[i]:ends[i]]`; text `t` starts at word `bounds[t]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, table: bytes) -> "Words":
        """Translate binary texts with the byte `table`, then split them on spaces."""
        raw_texts = texts.to_pylist()
        data = np.frombuffer(
            b" ".join([b"", *raw_texts, b" " * _BLOCK_BYTES]).translate(table), np.uint8
        )
        in_word = data != SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts = boundaries[::2] + 1
        ends = boundaries[1::2] + 1
        text_starts = sizes_to_offsets([len(text) + 1 for text in raw_texts])
        return cls(data, starts, ends, np.searchsorted(starts, text_starts))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def spelled(self) -> pa.Array:
        """Return all words as an Arrow binary array."""
        return to_binary_array(
            self.data[self.data != SPACE], sizes_to_offsets(self.ends - self.starts)
        )

    def single_spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes of all words, each followed by one space, and the word offsets."""
        mask = self.data != SPACE
        mask[self.ends] = True
        return self.data[mask], sizes_to_offsets(self.ends - self.starts + 1)

    def joined(self) -> pa.Array:
        """Join each text's words with single spaces."""
        data, word_starts = self.single_spaced()
        text_ranges = pairwise(word_starts[self.bounds].tolist())
        return pa.array(
            [data[start:end][:-1].tobytes() for start, end in text_ranges], pa.binary()
        )

    def only(self, mask: np.ndarray) -> "Words":
        """Keep the words selected by `mask` and replace the rest with spaces."""
        run_lengths = np.diff(self.starts, prepend=0, append=len(self.data))
        data = np.where(
            np.repeat(np.append(False, mask), run_lengths), self.data, np.uint8(SPACE)
        )
        return Words(
            data,
            self.starts[mask],
            self.ends[mask],
            sizes_to_offsets(mask)[self.bounds],
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        sizes = self.ends - self.starts
        hashes = mix64(
            self._blocks(self.starts, sizes) + sizes.view(np.uint64) * GOLDEN_RATIO_64
        )
        long_words = np.flatnonzero(sizes > _BLOCK_BYTES)
        n_extra_blocks = (sizes[long_words] - 1) // _BLOCK_BYTES
        word_indices = long_words[sizes_to_parent_indices(n_extra_blocks)]
        offsets = (
            concat_ranges(np.ones_like(n_extra_blocks), n_extra_blocks) * _BLOCK_BYTES
        )
        blocks = self._blocks(
            self.starts[word_indices] + offsets, sizes[word_indices] - offsets
        )
        block_hashes = mix64(mix64(blocks) + offsets.view(np.uint64) * GOLDEN_RATIO_64)
        hashes[long_words] = mix64(
            hashes[long_words]
            + np.add.reduceat(block_hashes, sizes_to_offsets(n_extra_blocks)[:-1])
        )
        return hashes

    def _blocks(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Pack up to eight bytes from each start offset into one 64-bit integer."""
        n_positions = len(self.data) - _BLOCK_BYTES + 1
        strided_view = np.ndarray(n_positions, "<u8", self.data, strides=(1,))
        excess_bits = np.maximum(_BLOCK_BYTES - sizes, 0) * 8
        return strided_view[starts] << excess_bits.view(np.uint64)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every full sliding window of `width` consecutive values."""
    n_windows = max(len(hashes) - width + 1, 0)
    windows = hashes[:n_windows].copy()
    for offset in range(1, width):
        windows *= GOLDEN_RATIO_64
        windows += hashes[offset : offset + n_windows]
    return mix64(windows)
