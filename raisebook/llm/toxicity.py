"""Toxicity scoring with a factorization machine over hashed terms.

Terms are a text's words and their stems. Spark ranks the hashed terms by association with the
label, the model is fitted on the top-ranked terms, and executors score full texts with the
broadcast model. Pairwise interactions let it learn that two terms, such as a taunt and the name of
a group, are harmless separately but abusive together.
"""

from dataclasses import asdict, dataclass, replace
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    lit,
    log,
    try_divide,
    xxhash64,
)

from raisebook.llm.batches import (
    Batches,
    to_list_array,
    split_by_text_size,
    map_batches,
    sizes_to_parent_indices,
)
from raisebook.llm.corpus import select_id_and_text, deduplicate_by_key, scratch_space
from raisebook.llm.factorization import FactorizationMachine, SparseRows, TrainingConfig
from raisebook.llm.stored_arrays import load_arrays, save_arrays
from raisebook.llm.words import ALPHANUMERIC_LOWER_TABLE, Words

THRESHOLD = 0.7
SAMPLE_PER_CLASS = 20_000
NUM_FEATURES = 2048
BUCKET_BITS = 24

# Stemming by truncation is language-independent. The full word is always included as a term too.
STEM_BYTES = 5

# Added to the word count to smooth term frequencies, so one word cannot dominate a short text.
_PRIOR_WORDS = 50


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier. `buckets` holds the selected term hash buckets, in feature order."""

    buckets: np.ndarray
    machine: FactorizationMachine | None = None

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        *,
        sample_per_class: int = SAMPLE_PER_CLASS,
        num_features: int = NUM_FEATURES,
        training: TrainingConfig = TrainingConfig(),
    ) -> "ToxicityModel":
        """Fit the model on the documents that have a label in `labels` (`doc_id`, `toxic`).

        Up to `sample_per_class` documents per class are sampled by ID hash, and each is reduced to
        at most `num_features` values. Null labels are ignored, and a document is toxic if any of
        its labels is true. Unless both classes are present, all texts get the same score, which
        is 0.5 if there are no training examples.
        """
        sample_df = _stratified_sample(
            deduplicate_by_key(select_id_and_text(documents)), labels, sample_per_class
        )
        with scratch_space(documents.sparkSession, "toxicity") as scratch:
            sample_df = scratch.store(sample_df, "sample")
            vectorizer = cls(_select_top_buckets(sample_df, num_features))

            def extract_features(batches: Batches) -> Batches:
                for batch in split_by_text_size(batches):
                    rows = vectorizer._features(batch["text"])
                    columns, values = (
                        to_list_array(entries, rows.bounds) for entries in rows[1:]
                    )
                    labeled = batch.select(["doc_id", "toxic"])
                    yield labeled.append_column("columns", columns).append_column(
                        "values", values
                    )

            schema = (
                "doc_id long, toxic boolean, columns array<short>, values array<float>"
            )
            table = (
                map_batches(sample_df, extract_features, schema)
                .toArrow()
                .sort_by("doc_id")
            )
        columns, values = (
            table[name].combine_chunks() for name in ("columns", "values")
        )
        rows = SparseRows(
            *(np.array(a) for a in (columns.offsets, columns.values, values.values))
        )
        is_toxic = table["toxic"].to_numpy()
        buckets = vectorizer.buckets
        return cls(
            buckets, FactorizationMachine.fit(rows, is_toxic, len(buckets), training)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to the new directory `path`, so later data is scored consistently."""
        save_arrays(spark, path, buckets=self.buckets, **asdict(self.machine))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        buckets, *parameters = load_arrays(
            spark, path, "buckets", "bias", "weights", "factors"
        )
        return cls(buckets, FactorizationMachine(*parameters))

    def score(self, documents: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return each row's `doc_id`, `score` (0 to 1) and `predicted` (1 if score >= `threshold`).

        Null or empty text gets the same score as text with no in-vocabulary terms.
        """
        model_bc = documents.sparkSession.sparkContext.broadcast(self)

        def score_batches(batches: Batches) -> Batches:
            model = model_bc.value
            for batch in split_by_text_size(batches):
                scores = model.machine.probabilities(model._features(batch["text"]))
                yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

        scored_df = map_batches(
            select_id_and_text(documents), score_batches, "doc_id long, score double"
        )
        return scored_df.withColumn(
            "predicted", (col("score") >= threshold).cast("int")
        )

    @cached_property
    def _column_of_bucket(self) -> np.ndarray:
        columns = np.full(2**BUCKET_BITS, -1, np.int16)
        columns[self.buckets] = np.arange(len(self.buckets))
        return columns

    def _features(self, texts: pa.Array) -> SparseRows:
        """Vectorize texts as the square root of each term's smoothed frequency, in percent."""
        words = Words.of(texts, ALPHANUMERIC_LOWER_TABLE)
        text_indices, buckets = _hash_terms(words)
        columns = self._column_of_bucket[buckets]
        in_vocab = columns >= 0
        keys, counts = np.unique(
            text_indices[in_vocab] << 16 | columns[in_vocab], return_counts=True
        )
        text_indices = keys >> 16
        values = np.sqrt(
            100 * counts / (words.counts[text_indices] + _PRIOR_WORDS), dtype=np.float32
        )
        offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        return SparseRows(offsets, keys.astype(np.int16), values)


def _hash_terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of every term occurrence."""
    long_words = np.flatnonzero(words.ends - words.starts > STEM_BYTES)
    stems = replace(
        words,
        starts=words.starts[long_words],
        ends=words.starts[long_words] + STEM_BYTES,
    )
    hashes = np.concatenate([words.hashes(), ~stems.hashes()])
    text_indices = sizes_to_parent_indices(words.counts)
    return np.concatenate([text_indices, text_indices[long_words]]), (
        hashes >> (64 - BUCKET_BITS)
    ).view(np.int64)


def _stratified_sample(
    texts_df: DataFrame, labels: DataFrame, per_class: int
) -> DataFrame:
    doc_labels_df = labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("boolean")).alias("toxic")
    )
    matched_df = doc_labels_df.join(texts_df.select("doc_id"), "doc_id", "left_semi")
    class_samples = [
        matched_df.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(per_class)
        for label in (False, True)
    ]
    return texts_df.join(broadcast(reduce(DataFrame.union, class_samples)), "doc_id")


def _select_top_buckets(sample_df: DataFrame, num_features: int) -> np.ndarray:
    """Select the top hash buckets, ranked by a G-test of term presence against the label."""
    if num_features >= 2**15:
        raise ValueError("there must be fewer than 32,768 features")

    def count_terms(batches: Batches) -> Batches:
        for batch in split_by_text_size(batches, 2**22):
            text_indices, buckets = _hash_terms(
                Words.of(batch["text"], ALPHANUMERIC_LOWER_TABLE)
            )
            doc_terms, _ = np.unique(
                text_indices << BUCKET_BITS | buckets, return_counts=True
            )
            is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[
                doc_terms >> BUCKET_BITS
            ]
            keys, counts = np.unique(
                doc_terms % 2**BUCKET_BITS * 2 + is_toxic, return_counts=True
            )
            yield pa.record_batch(
                {"bucket": keys // 2, "toxic": counts * (keys % 2), "n": counts}
            )

    total_docs, total_toxic = sample_df.agg(F.count("*"), count_if("toxic")).first()
    counts_df = map_batches(sample_df, count_terms, "bucket long, toxic long, n long")
    totals_df = counts_df.groupBy("bucket").agg(
        F.sum("toxic").alias("toxic"), F.sum("n").alias("n")
    )
    n_toxic, n_docs = col("toxic"), col("n")
    gain = _log_likelihood(n_toxic, n_docs) + _log_likelihood(
        total_toxic - n_toxic, total_docs - n_docs
    )
    top_df = (
        totals_df.filter("n > 1").orderBy(gain.desc(), "bucket").limit(num_features)
    )
    return np.array([row.bucket for row in top_df.collect()], np.int64)


def _log_likelihood(n_toxic: Column, n_docs: Column) -> Column:
    """Return the Bernoulli log-likelihood of `n_toxic` out of `n_docs` at the observed rate."""
    terms = (
        count * log(try_divide(count, n_docs)) for count in (n_toxic, n_docs - n_toxic)
    )
    return sum(coalesce(term, lit(0.0)) for term in terms)
