"""Helpers for building small synthetic test corpora."""

import random
import re
import string
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_dataframe

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "hash",
    "count",
    "digest",
    "bucket",
    "start",
    "rank",
    "rate",
    "a.b",
)

_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def corpus(
    spark: SparkSession, texts: Mapping | Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a (doc_id, text) DataFrame with extra columns that could cause name collisions."""
    rows = texts.items() if isinstance(texts, Mapping) else texts
    return with_conflicting_columns(
        create_dataframe(spark, rows, "doc_id long, text string")
    ).repartition(partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[lit("mine").alias(name) for name in CONFLICTING_COLUMNS])


def random_words(seed: int, num_words: int, vocabulary: int = 5000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(num_words)]


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_LOWER_ASCII)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
