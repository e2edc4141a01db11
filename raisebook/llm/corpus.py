"""Helpers for reading corpus tables and materializing intermediate results in shared storage."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, max_by, struct, to_json

from raisebook.scaling.joins import broadcast_if_small, fits_broadcast, lookup_join
from raisebook.sources.folders import short_lived_scratch
from raisebook.workspace import get_shared_folder, staged

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def select_id_and_text(documents_df: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, with `text` as non-null UTF-8 bytes."""
    return documents_df.select(
        col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )


def deduplicate_by_key(
    df: DataFrame, key_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return one row per key, dropping rows with a null in any of `key_cols`.

    Among duplicates, the row whose JSON representation sorts last is kept, so the result is
    deterministic. Keys are counted first so that only rows with duplicate keys are shuffled.
    """
    non_null_df = df.dropna(subset=list(key_cols))
    duplicate_keys_df = (
        non_null_df.groupBy(*key_cols)
        .agg(count("*").alias("_rows"))
        .filter("_rows > 1")
        .select(*key_cols)
    )
    if duplicate_keys_df.isEmpty():
        return non_null_df
    duplicate_keys_df = broadcast_if_small(staged(duplicate_keys_df, "repeated-keys"))
    deduplicated_df = (
        non_null_df.join(duplicate_keys_df, list(key_cols), "left_semi")
        .select(*key_cols, struct("*").alias("_row"))
        .groupBy(*key_cols)
        .agg(max_by("_row", to_json("_row")).alias("_row"))
        .select("_row.*")
    )
    return deduplicated_df.unionByName(
        non_null_df.join(duplicate_keys_df, list(key_cols), "left_anti")
    )


def exclude_doc_ids(documents_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is not in the materialized table `excluded_df`."""
    ids_df = broadcast_if_small(excluded_df.select("doc_id"))
    return documents_df.join(
        ids_df, documents_df["doc_id"] == ids_df["doc_id"], "left_anti"
    )


def join_lookup(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    *,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join to the materialized `lookup_df`: a broadcast join if it is small enough, else salted."""
    return lookup_join(
        fact_df,
        lookup_df,
        join_keys,
        spread_by=spread_by,
        how=how,
        lookup_is_small=fits_broadcast(lookup_df),
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class ScratchDir:
    """A directory for one operator's intermediate tables, which survive executor loss."""

    path: str

    def store(self, df: DataFrame, purpose: str) -> DataFrame:
        """Materialize `df` to Parquet, clean up its shuffle files, and return the written table."""
        spark = df.sparkSession
        path = f"{self.path}/{purpose}-{uuid.uuid4().hex[:8]}"
        previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            df.write.parquet(path)
        finally:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
        return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_space(spark: SparkSession, purpose: str) -> Iterator[ScratchDir]:
    """Yield a temporary directory that is deleted on exit; results must be persisted elsewhere."""
    with short_lived_scratch(spark, get_shared_folder(spark), purpose) as path:
        yield ScratchDir(path)
