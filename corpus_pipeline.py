"""Turn a raw corpus into training tokens: filter, deduplicate, decontaminate, mix and encode.

Each stage takes the session, the output of the previous stage, and the corpus directory containing
`labels` and `benchmark`. All but the last preserve the input schema, so extra columns pass through
regardless of their names. Null text is treated as empty and retained, and empty input produces
empty output. The three filter stages drop rows with a null `doc_id` and deduplicate on it; from
the mixing stage onward, upsampled copies of a document share the same ID.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct

from raisebook.llm import mixing
from raisebook.llm.corpus import deduplicate_by_key, read_table, exclude_doc_ids
from raisebook.llm.decontamination import find_contamination
from raisebook.llm.near_duplicates import near_duplicates
from raisebook.llm.queries import SOURCE_WEIGHTS, pack_and_verify, score_with_holdout
from raisebook.sources.folders import list_completed_subfolders, require_disjoint_paths
from raisebook.workspace import new_output_folder, staged


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the `labels` table."""
    docs = deduplicate_by_key(docs)
    scores = score_with_holdout(docs, read_table(spark, sf_dir, "labels"))
    return exclude_doc_ids(docs, staged(scores.filter("predicted = 1"), "toxic"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the document with the lowest ID in each near-duplicate cluster."""
    docs = deduplicate_by_key(docs)
    return exclude_doc_ids(docs, near_duplicates(docs).filter("NOT kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the `benchmark` table."""
    docs = deduplicate_by_key(docs)
    contamination = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return exclude_doc_ids(docs, contamination.filter("contaminated"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents so each source reaches its target share of words."""
    rates = mixing.compute_sampling_rates(
        docs, mixing.weight_round_robin(SOURCE_WEIGHTS)
    )
    nested_docs = docs.select("doc_id", "source", struct("*").alias("document"))
    return mixing.resample_documents(nested_docs, rates).select("document.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files and return each row's position in them, plus the output `folder`."""
    output_dir = new_output_folder(spark)
    return pack_and_verify(docs, output_dir).withColumn("folder", lit(output_dir))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("token_files", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, staging each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs


def run_with_checkpoints(spark: SparkSession, sf_dir: str, work_dir: str) -> DataFrame:
    """Like `run`, but write a durable checkpoint under `work_dir` after each stage.

    A rerun resumes after the last completed stage, so use a separate `work_dir` for each corpus
    version. Every attempt writes to a new directory, and incomplete attempts are ignored.
    """
    require_disjoint_paths(spark, sf_dir, work_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir = f"{work_dir}/{name}"
        if not list_completed_subfolders(spark, stage_dir):
            stage(spark, docs, sf_dir).write.parquet(
                f"{stage_dir}/attempt-{uuid.uuid4().hex}"
            )
        docs = spark.read.parquet(
            f"{stage_dir}/{list_completed_subfolders(spark, stage_dir)[0]}"
        )
    return docs
