"""Quarantine for invalid input. Parsers set `reason` on rejected rows and leave it null otherwise."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from raisebook.functions.numbers import percent
from raisebook.sources.folders import overwrite_writer


def retain_rejected_text(parsed_df: DataFrame) -> DataFrame:
    """Keep the raw text of rejected rows only, to avoid storing accepted data twice."""
    return parsed_df.withColumn(
        "rejected_text", expr("IF(reason IS NULL, NULL, rejected_text)")
    )


def get_accepted(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("reason IS NULL").drop("reason", "rejected_text")


def get_rejected(parsed_df: DataFrame, *id_columns: str) -> DataFrame:
    """Return the ID columns, rejection reason and raw text of each rejected row."""
    return parsed_df.filter("reason IS NOT NULL").select(
        *id_columns, "reason", "rejected_text"
    )


def write_rejected(rejected_df: DataFrame, path: str) -> None:
    overwrite_writer(rejected_df, path).save(format="parquet")


def count_outcomes(parsed_feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Count the items in each feed by outcome: `accepted` or the rejection reason."""
    outcome_dfs = [
        parsed_df.select(lit(feed).alias("feed"), coalesce("reason", lit("accepted")))
        for feed, parsed_df in parsed_feeds.items()
    ]
    feed_total = F.sum("items").over(Window.partitionBy("feed"))
    return (
        reduce(DataFrame.union, outcome_dfs)
        .toDF("feed", "outcome")
        .groupBy("feed", "outcome")
        .agg(count("*").alias("items"))
        .withColumn("pct_of_feed", percent(col("items"), feed_total))
    )
