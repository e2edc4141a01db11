"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts n-grams per partition and sums the counts in Spark. For prediction, the resulting
log-probability matrix is broadcast, and each batch of texts is scored against it in NumPy as a
sparse matrix of n-gram occurrences.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from raisebook.llm.batches import (
    Batches,
    sizes_to_offsets,
    split_by_text_size,
    map_batches,
    segment_sums,
)
from raisebook.llm.corpus import text_or_empty
from raisebook.llm.stored_arrays import load_arrays, save_arrays
from raisebook.llm.words import SPACE, make_translation_table

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
BUCKET_BITS = 17

# Limits the size of the log-likelihood matrix, which takes half a megabyte per language.
MAX_LANGUAGES = 256

_NUM_BUCKETS = 2**BUCKET_BITS
_BATCH_BYTES = 2**18
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_LETTERS_ONLY_TABLE = make_translation_table(rb"[\x00-\x40\x5B-\x60\x7B-\x7F]")


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes language classifier. `log_likelihoods` has a row per language, sorted by name."""

    languages: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray

    @classmethod
    def fit(cls, documents: DataFrame, smoothing: float = 0.1) -> "LanguageModel":
        """Train on the full `text` of every row with a non-null `lang`."""
        labelled = documents.filter(col("lang").isNotNull()).select(
            col("lang").cast("string"), text_or_empty().cast("binary").alias("text")
        )
        doc_counts = dict(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1))
        if len(doc_counts) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
        languages = sorted(doc_counts)
        partial_counts = map_batches(
            labelled, _count_ngrams, "lang string, bucket long, n long"
        )
        totals = (
            partial_counts.groupBy("lang", "bucket")
            .agg(F.sum("n").alias("n"))
            .toArrow()
        )

        counts = np.zeros((len(languages), _NUM_BUCKETS), np.float32)
        lang_indices = pc.index_in(
            totals["lang"], pa.array(languages, pa.string())
        ).to_numpy()
        counts[lang_indices, totals["bucket"].to_numpy()] = totals["n"].to_numpy()
        # N-grams not seen in any language keep a weight of 0, so they do not affect predictions.
        is_seen = counts.any(axis=0)
        smoothed = counts[:, is_seen] + smoothing
        counts[:, is_seen] = np.log(
            smoothed / smoothed.sum(axis=1, keepdims=True, dtype=np.float64)
        )
        return cls(
            languages, np.log([doc_counts[language] for language in languages]), counts
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to the new directory `path`, for reuse on data without `lang` labels."""
        arrays = {
            "log_priors": self.log_priors,
            "log_likelihoods": self.log_likelihoods,
        }
        save_arrays(spark, path, languages=np.array(self.languages, str), **arrays)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        languages, *arrays = load_arrays(
            spark, path, "languages", "log_priors", "log_likelihoods"
        )
        return cls(languages.tolist(), *arrays)

    def predict(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id`, the most likely language `lang_pred` and its posterior `score` per row.

        Texts that are null or contain no letters get `und` with score 0, as do all texts if the
        model had no training data. Ties are broken by language name, in ascending order.
        """
        broadcast_model = documents.sparkSession.sparkContext.broadcast(self)

        def predict_batches(batches: Batches) -> Batches:
            for batch in split_by_text_size(batches, _BATCH_BYTES):
                predictions, scores = broadcast_model.value._likeliest(batch["text"])
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "lang_pred": pc.if_else(
                            batch["has_letter"], predictions, UNDETERMINED
                        ),
                        "score": pc.if_else(batch["has_letter"], scores, 0.0),
                    }
                )

        texts = documents.select(
            col("doc_id").cast("long"),
            text_or_empty().cast("binary").alias("text"),
            text_or_empty().rlike(r"\p{L}").alias("has_letter"),
        )
        return map_batches(
            texts, predict_batches, "doc_id long, lang_pred string, score double"
        )

    def _likeliest(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        if not self.languages:
            return pa.repeat(UNDETERMINED, len(texts)), np.zeros(len(texts))
        log_scores = np.repeat(self.log_priors[:, None], len(texts), axis=1)
        for buckets, offsets in _hash_ngrams(texts):
            for lang_scores, weights in zip(log_scores, self.log_likelihoods):
                lang_scores += segment_sums(weights.take(buckets), offsets)
        posterior = 1 / np.exp(log_scores - log_scores.max(axis=0)).sum(axis=0)
        return pa.array(self.languages).take(log_scores.argmax(axis=0)), posterior


def _count_ngrams(batches: Batches) -> Batches:
    counts: dict[str, np.ndarray] = defaultdict(
        lambda: np.zeros(_NUM_BUCKETS, np.int64)
    )
    for batch in split_by_text_size(batches):
        for language in batch["lang"].unique():
            for buckets, _ in _hash_ngrams(
                batch["text"].filter(pc.equal(batch["lang"], language))
            ):
                counts[language.as_py()] += np.bincount(buckets, minlength=_NUM_BUCKETS)
    for language, totals in counts.items():
        nonzero_buckets = np.flatnonzero(totals[1:]) + 1
        lang_column = pa.repeat(language, len(nonzero_buckets))
        yield pa.record_batch(
            {
                "lang": lang_column,
                "bucket": nonzero_buckets,
                "n": totals[nonzero_buckets],
            }
        )


def _hash_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n, yield the hash bucket of the n-gram at every position, and the text offsets.

    Texts are lowercased and padded with spaces, and each run of ASCII non-letters collapses to one
    space. N-grams that cross a text boundary get bucket 0, which is never counted.
    """
    padded_texts = [
        f" {text.translate(_LETTERS_ONLY_TABLE).decode(errors='replace').lower()} "
        for text in texts.to_pylist()
    ]
    code_points = np.frombuffer("".join(padded_texts).encode("utf-32-le"), np.uint32)
    offsets = sizes_to_offsets([len(text) for text in padded_texts])
    is_space = code_points == SPACE
    is_extra_space = np.concatenate([[False], is_space[1:] & is_space[:-1]])
    is_extra_space[offsets[:-1]] = False
    offsets -= np.searchsorted(np.flatnonzero(is_extra_space), offsets)
    code_points = np.concatenate(
        [code_points[~is_extra_space], np.zeros(MAX_NGRAM_LENGTH, np.uint32)]
    )

    hashes = np.ones(offsets[-1], np.uint32)
    for char_index in range(MAX_NGRAM_LENGTH):
        hashes ^= hashes >> 15
        hashes += code_points[char_index : char_index + len(hashes)]
        hashes *= _HASH_MULTIPLIER
        buckets = (hashes >> (32 - BUCKET_BITS)).astype(np.intp)
        for offset_from_end in range(1, char_index + 1):
            buckets[np.maximum(offsets[1:] - offset_from_end, offsets[:-1])] = 0
        yield buckets, offsets
