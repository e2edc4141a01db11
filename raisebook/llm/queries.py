"""Queries that run each operator on a full corpus table with production settings.

The corpus directory holds `documents`, `labels`, `benchmark` and `pages` as `<name>.parquet`. Texts
and files are reported as digests, so results can be compared without storing the content twice.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lit,
    lower,
    sha2,
    size,
    sort_array,
)

from raisebook.llm import mixing, warc
from raisebook.llm.corpus import read_table, text_or_empty
from raisebook.llm.decontamination import find_contamination
from raisebook.llm.digest_index import DigestIndex
from raisebook.llm.language import LanguageModel
from raisebook.llm.near_duplicates import near_duplicates
from raisebook.llm.repeated_spans import remove_repeated_spans
from raisebook.llm.sharding import assign_shards
from raisebook.llm.token_files import read_token_files, write_token_files
from raisebook.llm.toxicity import ToxicityModel
from raisebook.workspace import new_output_folder, staged

SOURCE_WEIGHTS = (1, 2, 3)
NUM_SHARDS = 24
ROW_OVERHEAD_BYTES = 8
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is kept."""
    return near_duplicates(read_table(spark, sf_dir, "documents"))


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add all documents to a new digest index and report, for each, which exact copy is kept."""
    index = DigestIndex(spark, new_output_folder(spark))
    dedup_results = index.admit(read_table(spark, sf_dir, "documents"))
    return dedup_results.withColumn("text_sha256", lower(F.hex("digest"))).drop(
        "digest"
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the `held_out` third."""
    documents, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return score_with_holdout(documents, labels)


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many of each document's words overlap the benchmark, and which items match."""
    documents, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write pages to WARC archives with payload deduplication and read back each page's record."""
    output_dir = new_output_folder(spark)
    warc.write_archives(
        warc.pages_to_chunks(read_table(spark, sf_dir, "pages")), output_dir
    )
    return warc.summarise_records(warc.read_archives(spark, output_dir)).select(
        warc.parse_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.parse_page_id("refers_to").alias("refers_to"),
    )


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the `held_out` fifth."""
    documents = read_table(spark, sf_dir, "documents")
    is_held_out = _assign_fold(5) == 0
    predictions = LanguageModel.fit(documents.filter(~is_held_out)).predict(documents)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def packed_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write token files and read back each document's offset, token count and checksum."""
    return pack_and_verify(
        read_table(spark, sf_dir, "documents"), new_output_folder(spark)
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix the same size as the corpus."""
    documents = read_table(spark, sf_dir, "documents")
    doc_sizes = staged(
        documents.select("doc_id", "source", mixing.word_count().alias("size")), "sizes"
    )
    weighting = mixing.weight_round_robin(SOURCE_WEIGHTS)
    rates = mixing.compute_sampling_rates(doc_sizes, weighting, size=col("size"))
    sampled_words = col("size") * col("copies")
    return mixing.with_copy_counts(doc_sizes, rates).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "copies",
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus and summarize each document's remaining text."""
    deduplicated = remove_repeated_spans(read_table(spark, sf_dir, "documents"))
    return deduplicated.withColumn("kept_sha256", sha2("text", 256)).drop("text")


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a shard and slot so that shard row counts differ by at most one."""
    text_bytes = text_or_empty().cast("binary")
    doc_stats = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    return assign_shards(doc_stats, NUM_SHARDS).select(
        *doc_stats.columns,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "hops",
    )


def score_with_holdout(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score toxicity, holding out a third of the labels for model evaluation."""
    is_held_out = _assign_fold(3) == 1
    scores = ToxicityModel.fit(documents, labels.filter(~is_held_out)).score(documents)
    return scores.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")


def pack_and_verify(
    documents: DataFrame, path: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files to `path`, then read them back and summarize each document.

    `tokenizer_dir` defaults to the environment variable `TOKENIZER_DIR`.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    write_token_files(documents, path, tokenizer_path, EOS_TOKEN_ID, by_word=True)
    tokenized = read_token_files(documents.sparkSession, path)
    return tokenized.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds
