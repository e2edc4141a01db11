"""Substring deduplication: remove passages that occur earlier in the corpus.

`de_bruijn` generates candidate unitigs. Each is verified by comparing the words at its source
position with those at every later occurrence. The few that fail because of a fingerprint collision
are rechecked window by window, so collisions cause neither false positives nor false negatives.
"""

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    collect_list,
    explode,
    floor,
    lit,
    sequence,
    struct,
)

from raisebook.llm.batches import Batches, split_by_text_size, map_batches
from raisebook.llm.corpus import (
    ScratchDir,
    select_id_and_text,
    deduplicate_by_key,
    join_lookup,
    scratch_space,
)
from raisebook.llm.de_bruijn import find_unitig_occurrences
from raisebook.llm.words import WHITESPACE_TABLE, Words
from raisebook.scaling.joins import lookup_join, prefilter_by_keys
from raisebook.workspace import staged

WINDOW_WORDS = 20

# A heavily quoted document is processed as multiple rows, each with at most this many spans.
_SPANS_PER_ROW = 4096

_SPAN_COLUMNS = ["doc_id", "start", "edges"]
_DIGEST_COLUMNS = ["digest_high", "digest_low"]


def find_repeated_spans(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Return spans (`doc_id`, `start`, `end`) in which every `window`-word n-gram occurs earlier.

    Earlier means in a document with a smaller id, or at a lower position in the same document.
    Words are split on ASCII whitespace and compared without normalization. Positions are zero-based
    word offsets, `end` is exclusive, and spans may overlap. Rows with a null id are dropped and the
    rest are deduplicated by id.
    """
    return _compute_spans(deduplicate_by_key(select_id_and_text(documents)), window)


def remove_repeated_spans(
    documents: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return each document's `doc_id`, `n_words`, `n_removed` and `text` with repeats removed.

    Removes the spans reported by `find_repeated_spans` and joins the remaining words with single
    spaces. Null text becomes an empty string.
    """
    texts = deduplicate_by_key(select_id_and_text(documents))
    spans = collect_list(struct("start", "end")).alias("spans")
    with_spans = texts.join(
        _compute_spans(texts, window).groupBy("doc_id").agg(spans), "doc_id", "left"
    )
    stripped = map_batches(
        with_spans,
        _strip_spans,
        "doc_id long, n_words long, n_removed long, text binary",
    )
    return stripped.withColumn("text", col("text").cast("string"))


def _compute_spans(texts: DataFrame, window: int) -> DataFrame:
    with scratch_space(texts.sparkSession, "repeated-spans") as scratch:
        occurrences = find_unitig_occurrences(texts, window, scratch)
        hashed = scratch.store(_with_digest(occurrences, texts, window), "spelled")
        has_mismatch = array_max(
            array(*[F.min(column) < F.max(column) for column in _DIGEST_COLUMNS])
        )
        failed_unitigs = (
            hashed.groupBy("unitig").agg(has_mismatch.alias("failed")).filter("failed")
        )
        failed_unitigs = scratch.store(failed_unitigs, "failed")

        flagged = join_lookup(
            hashed, failed_unitigs, ["unitig"], spread_by="doc_id", how="left"
        )
        spans = flagged.filter("failed IS NULL AND NOT is_source").select(
            *_SPAN_COLUMNS
        )
        if not failed_unitigs.isEmpty():
            spans = spans.union(
                _verify_individual_windows(
                    flagged.filter("failed"), texts, window, scratch
                )
            )
        end = col("start") + col("edges") + window - 1
        return staged(
            spans.select("doc_id", "start", end.alias("end")), "repeated-spans"
        )


def _verify_individual_windows(
    failed_spans: DataFrame, texts: DataFrame, k: int, scratch: ScratchDir
) -> DataFrame:
    """Split all occurrences of failed unitigs into single windows and return the true repeats.

    If a window differs from its source, its actual first occurrence is also among these windows:
    that occurrence either has a mismatched source too, or is the source of a mismatched window.
    """
    window_start = explode(sequence("start", col("start") + col("edges") - 1))
    windows = failed_spans.select(
        "doc_id", window_start.alias("start"), lit(1).alias("edges")
    )
    windows = scratch.store(windows, "doubtful")
    hashed = _with_digest(
        windows, prefilter_by_keys(texts, windows.select("doc_id")), k
    )
    hashed = scratch.store(hashed, "windows")
    position = struct("doc_id", "start")
    first_positions = hashed.groupBy(*_DIGEST_COLUMNS).agg(
        F.min(position).alias("first")
    )
    joined = lookup_join(hashed, first_positions, _DIGEST_COLUMNS, spread_by="doc_id")
    return joined.filter(position > col("first")).select(*_SPAN_COLUMNS)


def _with_digest(spans: DataFrame, texts: DataFrame, k: int) -> DataFrame:
    """Add the SHA-256 digest of each span's words, truncated to 128 bits."""
    spans = spans.select(
        "doc_id", *[name for name in spans.columns if name != "doc_id"]
    )
    output_columns = [*spans.columns, *_DIGEST_COLUMNS]

    def hash_spans(batches: Batches) -> Batches:
        for batch in split_by_text_size(batches):
            words = Words.of(batch["text"], WHITESPACE_TABLE)
            data, word_starts = words.single_spaced()
            row_idx = batch["spans"].value_parent_indices().to_numpy()
            flat_spans = batch["spans"].flatten()
            start_word = words.bounds[row_idx] + flat_spans.field("start").to_numpy()
            end_word = start_word + flat_spans.field("edges").to_numpy() + k - 1
            byte_starts, byte_ends = (
                word_starts[start_word].tolist(),
                word_starts[end_word].tolist(),
            )
            digests = b"".join(
                hashlib.sha256(data[lo:hi]).digest()
                for lo, hi in zip(byte_starts, byte_ends)
            )
            digest_parts = np.frombuffer(digests, np.int64).reshape(-1, 4).T[:2]
            yield pa.record_batch(
                [batch["doc_id"].take(row_idx), *flat_spans.flatten(), *digest_parts],
                output_columns,
            )

    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("start"))
    grouped_spans = (
        spans.withColumn("part", floor(row_number / _SPANS_PER_ROW))
        .groupBy("doc_id", "part")
        .agg(collect_list(struct(*spans.columns[1:])).alias("spans"))
    )
    schema = ", ".join(
        f"{name} {dict(spans.dtypes).get(name, 'long')}" for name in output_columns
    )
    return map_batches(texts.join(grouped_spans, "doc_id"), hash_spans, schema)


def _strip_spans(batches: Batches) -> Batches:
    for batch in split_by_text_size(batches):
        words = Words.of(batch["text"], WHITESPACE_TABLE)
        doc_offsets = words.bounds[batch["spans"].value_parent_indices().to_numpy()]
        start_counts, end_counts = (
            np.bincount(
                doc_offsets + boundary.to_numpy(), minlength=len(words.starts) + 1
            )
            for boundary in batch["spans"].flatten().flatten()
        )
        remaining_words = words.only(np.cumsum(start_counts - end_counts)[:-1] == 0)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "n_removed": words.counts - remaining_words.counts,
                "text": remaining_words.joined(),
            }
        )
