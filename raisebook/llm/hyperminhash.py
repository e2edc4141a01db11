"""HyperMinHash sketches of word shingles (Yu and Weber, "HyperMinHash: MinHash in LogLog space").

Each shingle is hashed to a bucket, and each bucket stores its minimum hash in floating-point form:
the number of leading zeros and a few mantissa bits after the leading one. A register takes two
bytes instead of eight. Different minima can then collide, which the estimator corrects for.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from raisebook.llm.batches import (
    sizes_to_offsets,
    run_start_mask,
    sizes_to_parent_indices,
    concat_ranges,
)
from raisebook.llm.words import (
    WHITESPACE_LOWER_TABLE,
    GOLDEN_RATIO_64,
    Words,
    mix64,
    window_hashes,
)

EMPTY_REGISTER = 0

# Number of hash bits compared within a bucket; few enough for a double to represent exactly.
_VALUE_BITS = 48


class ShingleSets(NamedTuple):
    """Sets of sorted 64-bit shingle hashes; set `i` is `members[bounds[i]:bounds[i + 1]]`."""

    members: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> "ShingleSets":
        """Hash the distinct word shingles of each text, lowercasing A-Z.

        A non-empty text with fewer than `shingle_size` words yields a single shingle.
        """
        words = Words.of(texts, WHITESPACE_LOWER_TABLE)
        # Zero-pad each text so that a short text's only shingle does not reach into the next text.
        starts = words.bounds[:-1] + shingle_size * np.arange(len(texts))
        padded_hashes = np.zeros(
            words.bounds[-1] + shingle_size * len(texts), np.uint64
        )
        padded_hashes[concat_ranges(starts, words.counts)] = words.hashes()
        sizes = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
        shingles = window_hashes(padded_hashes, shingle_size)[
            concat_ranges(starts, sizes)
        ]
        offsets = sizes_to_offsets(sizes)
        for text_shingles in np.split(shingles, offsets[1:-1]):
            text_shingles.sort()
        is_distinct = run_start_mask(shingles, sizes_to_parent_indices(sizes))
        return cls(shingles[is_distinct], sizes_to_offsets(is_distinct)[offsets])

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def part(self, row_slice: slice) -> "ShingleSets":
        offsets = self.bounds[row_slice.start : row_slice.stop + 1]
        return ShingleSets(self.members[offsets[0] : offsets[-1]], offsets - offsets[0])


@dataclass(frozen=True)
class HyperMinHash:
    """Parameters of a sketch with `bands` * `band_rows` registers.

    Two sets with Jaccard similarity J share no LSH band with probability
    (1 - J ** band_rows) ** bands. With the defaults, that is 5e-6 at J = 0.75 and 5e-8 at J = 0.8.
    """

    bands: int = 32
    band_rows: int = 4
    mantissa_bits: int = 10

    def __post_init__(self) -> None:
        if not (0 <= self.mantissa_bits <= 10 and 0 < self.buckets <= 4096):
            raise ValueError(
                "a sketch has 1 to 4096 registers of at most 10 mantissa bits"
            )

    @property
    def buckets(self) -> int:
        return self.bands * self.band_rows

    def registers(self, sets: ShingleSets) -> np.ndarray:
        """Return one row of 16-bit registers per set: leading zeros plus one, then the mantissa."""
        bucket_ids = (sets.members >> _VALUE_BITS).view(np.int64) * self.buckets >> (
            64 - _VALUE_BITS
        )
        minima = np.full(len(sets.sizes) * self.buckets, 2**_VALUE_BITS, np.uint64)
        values = sets.members & (2**_VALUE_BITS - 1) | 1
        np.minimum.at(
            minima,
            sizes_to_parent_indices(sets.sizes) * self.buckets + bucket_ids,
            values,
        )
        # An empty bucket gets exponent 0 and mantissa 0, which equals EMPTY_REGISTER.
        fraction, bit_length = np.frexp(minima.astype(np.float64))
        mantissa = ((2 * fraction - 1) * 2**self.mantissa_bits).astype(np.int32)
        registers = (_VALUE_BITS + 1 - bit_length) << self.mantissa_bits | mantissa
        return registers.astype(np.uint16).reshape(-1, self.buckets)

    def band_keys(self, registers: np.ndarray) -> np.ndarray:
        """Return one row per sketch, with a 64-bit LSH key for each band.

        Small sets leave buckets empty, so sketches are densified: each empty bucket copies the
        first non-empty bucket in its own pseudorandom probe order. Two sets then still match on
        that bucket with probability equal to their similarity.
        """
        source_buckets = np.tile(np.arange(self.buckets), (len(registers), 1))
        row, bucket = np.nonzero(
            (registers == EMPTY_REGISTER) & registers.any(axis=1, keepdims=True)
        )
        for probe in self._borrowing_order.T:
            source_buckets[row, bucket] = probe[bucket]
            still_empty = registers[row, probe[bucket]] == EMPTY_REGISTER
            row = row[still_empty]
            bucket = bucket[still_empty]
        values = (
            source_buckets << 16 | np.take_along_axis(registers, source_buckets, axis=1)
        ).view(np.uint64)
        keys = np.arange(1, self.bands + 1, dtype=np.uint64)
        for column in np.moveaxis(values.reshape(-1, self.bands, self.band_rows), 2, 0):
            keys = mix64(keys * GOLDEN_RATIO_64 + column)
        return keys.view(np.int64)

    def estimate(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_size: np.ndarray,
        right_size: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the estimated Jaccard similarity and number of buckets compared for each pair."""
        is_filled = (left != EMPTY_REGISTER) | (right != EMPTY_REGISTER)
        num_compared = np.maximum(is_filled.sum(axis=-1), 1)
        match_rate = ((left == right) & is_filled).sum(axis=-1) / num_compared
        collision_prob = self.collision_rate(left_size, right_size)
        return (
            np.maximum((match_rate - collision_prob) / (1 - collision_prob), 0),
            num_compared,
        )

    def collision_rate(
        self, left_size: np.ndarray, right_size: np.ndarray
    ) -> np.ndarray:
        """Return the probability that two disjoint sets of these sizes collide in a given bucket.

        A register at x covers an interval of width x / (2 ln 2) / 2 ** mantissa_bits on average,
        and the two minima are approximately exponential, with rates proportional to the set sizes.
        """
        size_factor = (
            left_size * right_size / np.maximum(left_size + right_size, 1.0) ** 2
        )
        return size_factor / (2 * np.log(2) * 2**self.mantissa_bits)

    @cached_property
    def _borrowing_order(self) -> np.ndarray:
        sort_keys = mix64(
            np.arange(1, self.buckets**2 + 1, dtype=np.uint64) * GOLDEN_RATIO_64
        )
        return np.argsort(sort_keys.reshape(self.buckets, self.buckets), axis=1)
