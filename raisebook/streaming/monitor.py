"""Feed health metrics over sliding windows of landing dates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    sequence,
)

from raisebook.functions.dates import AsOfDate
from raisebook.functions.numbers import percent
from raisebook.operators import cleaning
from raisebook.operators.quality import issue_count, row_rules, severity
from raisebook.sources.keyed_table import KeyedTable
from raisebook.streaming.runner import run_stream

WINDOW_DAYS = 7
LATE_AFTER_DAYS = 7


def open_feed_health(spark: SparkSession, store_path: str) -> KeyedTable:
    return KeyedTable(spark, f"{store_path}/feed_health", ["window_start"])


def stream_feed_health(
    raw_df: DataFrame, store_path: str, as_of: AsOfDate, interval: str | None = None
) -> DataFrame:
    """Maintain and return counts of rejected, late and invalid rows per window, sliding daily."""
    table = open_feed_health(raw_df.sparkSession, store_path)
    landed_date = col("landed_at").cast("date")
    is_accepted = col("filing_date").isNotNull()
    flags_df = (
        cleaning.replace_null_tokens(raw_df)
        .transform(cleaning.standardise_dates, as_of)
        .transform(cleaning.standardise_amounts)
        .transform(cleaning.classify)
        .select(
            landed_date.alias("day"),
            (~is_accepted).alias("rejected"),
            (datediff(landed_date, "filing_date") > LATE_AFTER_DAYS).alias("late"),
            (is_accepted & (issue_count(row_rules().values()) > 0)).alias("faulty"),
        )
    )
    window_starts = sequence(date_sub("day", WINDOW_DAYS - 1), "day")
    accepted_count = col("landed_rows") - col("rejected_rows")
    metrics_df = (
        flags_df.withColumn("window_start", explode(window_starts))
        .groupBy("window_start")
        .agg(
            count("*").alias("landed_rows"),
            count_if("rejected").alias("rejected_rows"),
            count_if("late").alias("late_rows"),
            count_if("faulty").alias("issue_rows"),
        )
        .withColumn("issue_rate_pct", percent(col("issue_rows"), accepted_count))
        .withColumn("severity", severity(col("issue_rate_pct")))
    )
    run_stream(metrics_df, table.upsert, store_path, interval)
    return table.read()
