"""A positional inverted index of a corpus, for phrase and proximity search.

The index is partitioned by document, as in a search engine: each row of its Parquet table is a
segment with the complete postings for a few megabytes of text. Building and searching therefore
need no shuffle, and even the most frequent term is distributed as evenly as the corpus itself.

Phrase search takes the postings of the phrase's rarest term in a segment, subtracts that term's
offset in the phrase, and intersects the result with the remaining terms in order of frequency.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, inline, length, lit, pmod, xxhash64

from raisebook.llm.batches import (
    Batches,
    sizes_to_offsets,
    split_by_text_size,
    map_batches,
    sizes_to_parent_indices,
    concat_ranges,
    slice_by_weight,
)
from raisebook.llm.corpus import select_id_and_text, deduplicate_by_key, text_or_empty
from raisebook.llm.words import ALPHANUMERIC_LOWER_TABLE, Words
from raisebook.sources.folders import require_complete
from raisebook.workspace import staged

SEGMENT_TEXT_BYTES = 2**21

# Queries are broadcast in blocks of roughly this many bytes. Each block requires one index scan.
QUERY_BLOCK_BYTES = 2**22

_CANDIDATES_PER_BATCH = 2**20
_POSITION_BITS = 32
_SEGMENT_SCHEMA = (
    "doc_ids array<long>, n_words array<long>, "
    "terms binary, term_sizes binary, frequencies binary, positions binary"
)

# Rows are megabytes in size, so the Parquet writer must check its buffer size after every row.
_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(2**24),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


class PositionalIndex:
    """A positional index stored at `path`, reusable across searches and Spark sessions.

    Words are runs of ASCII letters, digits and non-ASCII characters. Only A-Z are lowercased.
    """

    def __init__(self, spark: SparkSession, path: str):
        require_complete(spark, path)
        self._segments = spark.read.schema(_SEGMENT_SCHEMA).parquet(path)

    @classmethod
    def build(
        cls, documents: DataFrame, path: str, segment_bytes: int = SEGMENT_TEXT_BYTES
    ) -> "PositionalIndex":
        """Index every word of every document and write the index to the new directory `path`.

        Null text has no words. Rows with a null id are dropped and the rest are deduplicated by id.
        """

        def build_segments(batches: Batches) -> Batches:
            return map(_build_index_segment, split_by_text_size(batches, segment_bytes))

        segments = map_batches(
            deduplicate_by_key(select_id_and_text(documents)),
            build_segments,
            _SEGMENT_SCHEMA,
        )
        segments.write.options(**_WRITE_OPTIONS).parquet(path)
        return cls(documents.sparkSession, path)

    def documents(self) -> DataFrame:
        """Return the `doc_id` and `n_words` of every indexed document."""
        exploded = self._segments.select(inline(arrays_zip("doc_ids", "n_words")))
        return exploded.toDF("doc_id", "n_words")

    def search(
        self, items: DataFrame, window: int | None = None, slop: int = 0
    ) -> DataFrame:
        """Find the occurrences of each item's `text`, as `doc_id`, `item_id`, `start` and `end`.

        If `window` is set, every n-gram of that length in an item is a phrase. A shorter item is a
        single phrase, and an item without words has none. `slop` is the maximum total number of
        extra words allowed between the words of a phrase. Overlapping matches of an item are
        merged. Positions are zero-based word offsets, and `end` is exclusive.
        """
        queries = items.select(
            "item_id", text_or_empty().cast("binary").alias("text")
        ).distinct()
        total_bytes = queries.agg(F.sum(length("text") + 1)).first()[0] or 0
        num_blocks = total_bytes // QUERY_BLOCK_BYTES + 1
        block_id = pmod(xxhash64("item_id", "text"), lit(num_blocks))
        block_matches = [
            self._matches(queries.filter(block_id == i), window, slop)
            for i in range(num_blocks)
        ]
        return reduce(DataFrame.union, block_matches)

    def _matches(self, queries: DataFrame, window: int | None, slop: int) -> DataFrame:
        table = queries.toArrow()
        item_ids, texts = (table[name].combine_chunks() for name in ("item_id", "text"))
        broadcast_queries = queries.sparkSession.sparkContext.broadcast(
            (item_ids, _Phrases.of(texts, window))
        )

        def search_segments(batches: Batches) -> Batches:
            ids, phrases = broadcast_queries.value
            for batch in batches:
                for row in batch.to_struct_array():
                    for doc_id, item_idx, start, end in _Segment.of(row).matches(
                        phrases, slop
                    ):
                        columns = [doc_id, ids.take(item_idx), start, end]
                        yield pa.record_batch(
                            columns, ["doc_id", "item_id", "start", "end"]
                        )

        schema = f"doc_id long, item_id {dict(queries.dtypes)['item_id']}, start long, end long"
        matches = staged(
            map_batches(self._segments, search_segments, schema), "matches"
        )
        broadcast_queries.destroy()
        return matches


@dataclass(frozen=True)
class _Phrases:
    """Encoded query phrases. Phrase `p` is `terms[starts[p]:][:sizes[p]]`, as `vocabulary` indices."""

    vocabulary: pa.Array
    terms: np.ndarray
    items: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, window: int | None) -> "_Phrases":
        words = Words.of(texts, ALPHANUMERIC_LOWER_TABLE)
        encoded = words.spelled().dictionary_encode()
        sizes = np.minimum(words.counts, window) if window else words.counts
        phrase_counts = np.where(sizes > 0, words.counts - sizes + 1, 0)
        item_idx = sizes_to_parent_indices(phrase_counts)
        starts = concat_ranges(words.bounds[:-1], phrase_counts)
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            item_idx,
            starts,
            sizes[item_idx],
        )


@dataclass(frozen=True)
class _Segment:
    """An index segment. Sorted `postings` pack a term id (high bits) and a position (low bits).

    Positions are continuous across the segment's documents; `doc_bounds` holds their start offsets.
    """

    doc_ids: np.ndarray
    doc_bounds: np.ndarray
    terms: pa.Array
    frequencies: np.ndarray
    postings: np.ndarray

    @classmethod
    def of(cls, row: pa.StructScalar) -> "_Segment":
        term_sizes, frequencies, positions = (
            _byte_unshuffle(row[name].as_buffer())
            for name in ("term_sizes", "frequencies", "positions")
        )
        buffers = [
            None,
            pa.py_buffer(sizes_to_offsets(term_sizes).astype(np.int32)),
            row["terms"].as_buffer(),
        ]
        return cls(
            doc_ids=row["doc_ids"].values.to_numpy(),
            doc_bounds=sizes_to_offsets(row["n_words"].values.to_numpy()),
            terms=pa.Array.from_buffers(pa.binary(), len(term_sizes), buffers),
            frequencies=frequencies,
            postings=sizes_to_parent_indices(frequencies) << _POSITION_BITS | positions,
        )

    def matches(self, phrases: _Phrases, slop: int) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield phrase matches as batches of (doc_id, item index, start, end)."""
        vocab_to_term_id = (
            pc.index_in(phrases.vocabulary, self.terms).fill_null(-1).to_numpy()
        )
        term_ids = vocab_to_term_id.astype(np.int64)[phrases.terms]
        missing_cumsum = sizes_to_offsets(term_ids < 0)
        has_all_terms = (
            missing_cumsum[phrases.starts + phrases.sizes]
            == missing_cumsum[phrases.starts]
        )
        spans = []
        for size in np.unique(phrases.sizes[has_all_terms]):
            phrase_idx = np.flatnonzero(has_all_terms & (phrases.sizes == size))
            phrase_matrix = term_ids[phrases.starts[phrase_idx, None] + range(size)]
            for row, start, end in self._find(phrase_matrix, slop):
                spans.append(
                    _merge_overlapping_spans(phrases.items[phrase_idx[row]], start, end)
                )
        if spans:
            item_idx, start, end = _merge_overlapping_spans(
                *map(np.concatenate, zip(*spans))
            )
            doc_idx = self._document_at(start)
            doc_start = self.doc_bounds[doc_idx]
            yield self.doc_ids[doc_idx], item_idx, start - doc_start, end - doc_start

    def _find(self, phrases: np.ndarray, slop: int) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of (row, start, end) matches for a matrix with one phrase per row."""
        frequency_order = np.argsort(self.frequencies[phrases], axis=1)
        rarest_terms = phrases[np.arange(len(phrases)), frequency_order[:, 0]]
        posting_offsets = sizes_to_offsets(self.frequencies)[rarest_terms]
        counts = self.frequencies[rarest_terms]
        for chunk in slice_by_weight(counts, _CANDIDATES_PER_BATCH):
            row = sizes_to_parent_indices(counts[chunk]) + chunk.start
            anchors = self.postings[
                concat_ranges(posting_offsets[chunk], counts[chunk])
            ]
            start = anchors % 2**_POSITION_BITS - frequency_order[row, 0]
            for offsets in frequency_order.T[1:]:
                expected = start + offsets[row]
                within_slop = (
                    self._next(phrases[row, offsets[row]], expected - slop)
                    <= expected + slop
                )
                row, start = row[within_slop], start[within_slop]
            yield self._in_order(phrases, row, start, slop)

    def _in_order(
        self, phrases: np.ndarray, row: np.ndarray, start: np.ndarray, slop: int
    ) -> tuple[np.ndarray, ...]:
        """Verify that each candidate's terms occur in order, trying every possible start position."""
        row = np.repeat(row, slop + 1)
        start = (start[:, None] - range(slop + 1)).ravel()
        first_term_matches = self._next(phrases[row, 0], start) == start
        row = row[first_term_matches]
        start = start[first_term_matches]
        max_end = np.minimum(
            start + phrases.shape[1] + slop,
            self.doc_bounds[self._document_at(start) + 1],
        )
        end = start
        for term_ids in phrases.T:
            end = np.minimum(self._next(term_ids[row], end), max_end) + 1
        is_match = end <= max_end
        return row[is_match], start[is_match], end[is_match]

    def _next(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after its position, or a value past the end."""
        term_prefix = term_ids << _POSITION_BITS
        posting_idx = np.searchsorted(
            self.postings, term_prefix + np.maximum(positions, 0)
        )
        next_positions = self.postings.take(posting_idx, mode="clip") - term_prefix
        return np.where(
            posting_idx < len(self.postings), next_positions, 2**_POSITION_BITS
        )

    def _document_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.doc_bounds, positions, side="right") - 1


def _merge_overlapping_spans(
    item_idx: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge the overlapping spans of each item."""
    item_prefix = item_idx << _POSITION_BITS
    starts = np.sort(item_prefix | start)
    ends = np.sort(item_prefix | end)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] >= ends[:-1]
    item_idx, start = np.divmod(starts[is_new_span], 2**_POSITION_BITS)
    return item_idx, start, ends[np.roll(is_new_span, -1)] % 2**_POSITION_BITS


def _build_index_segment(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Build the index segment for a batch of documents, as a single row."""
    words = Words.of(batch["text"], ALPHANUMERIC_LOWER_TABLE)
    encoded = words.spelled().dictionary_encode()
    term_ids = encoded.indices.to_numpy().astype(np.int64)
    postings = np.sort(term_ids << _POSITION_BITS | np.arange(len(term_ids)))
    vocabulary = pa.ListArray.from_arrays(
        [0, len(encoded.dictionary)], encoded.dictionary
    )
    return pa.record_batch(
        {
            "doc_ids": [batch["doc_id"].to_numpy()],
            "n_words": [words.counts],
            "terms": pc.binary_join(vocabulary, b""),
            "term_sizes": [
                _byte_shuffle(pc.binary_length(encoded.dictionary).to_numpy())
            ],
            "frequencies": [_byte_shuffle(np.bincount(term_ids))],
            "positions": [_byte_shuffle(postings)],
        }
    )


def _byte_shuffle(values: np.ndarray) -> bytes:
    """Encode the low 32 bits of each value, grouping bytes by significance to aid compression."""
    return values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _byte_unshuffle(data: pa.Buffer) -> np.ndarray:
    byte_planes = np.frombuffer(data, np.uint8).reshape(4, -1)
    return np.stack(byte_planes, axis=1).view("<u4").ravel().astype(np.int64)
