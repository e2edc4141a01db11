"""Streaming duplicate detection and provisional quarterly totals of deduplicated filings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, count

from raisebook.functions.dates import AsOfDate
from raisebook.functions.numbers import to_money
from raisebook.jobs.incremental import apply_deltas_to_totals
from raisebook.operators.cleaning import standardise
from raisebook.operators.duplicates import DUPLICATE_KEY
from raisebook.operators.quality import issue_count, row_rules
from raisebook.sources.keyed_table import KeyedTable
from raisebook.streaming.runner import run_stream


def open_duplicate_groups(spark: SparkSession, store_path: str) -> KeyedTable:
    return KeyedTable(spark, f"{store_path}/duplicate_groups", DUPLICATE_KEY)


def open_quarterly_totals(spark: SparkSession, store_path: str) -> KeyedTable:
    return KeyedTable(spark, f"{store_path}/quarterly_totals", ["filing_quarter"])


def follow_duplicate_groups(
    raw_df: DataFrame, store_path: str, as_of: AsOfDate, interval: str | None = None
) -> DataFrame:
    """Upsert one row per duplicate group, with its earliest `ingest_seq`, and return the table."""
    table = open_duplicate_groups(raw_df.sparkSession, store_path)
    groups_df = (
        standardise(raw_df, as_of)
        .groupBy(*DUPLICATE_KEY)
        .agg(
            F.min("ingest_seq").alias("first_seq"),
            (count("*") - 1).alias("duplicate_count"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .filter("duplicate_count > 0")
        .select("first_seq", *DUPLICATE_KEY, "duplicate_count", "last_landed_at")
    )
    run_stream(groups_df, table.upsert, store_path, interval)
    return table.read()


def follow_quarterly_totals(
    raw_df: DataFrame, store_path: str, as_of: AsOfDate, interval: str | None = None
) -> DataFrame:
    """Maintain and return quarterly totals of filings that pass all rules, with no outlier check.

    Only the earliest record of a duplicate group is eligible. That record is stored, so that its
    amounts can be retracted if an even earlier record is processed late.
    """
    earliest_records = KeyedTable(
        raw_df.sparkSession, f"{store_path}/group_leaders", DUPLICATE_KEY
    )
    totals = open_quarterly_totals(raw_df.sparkSession, store_path)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        earliest_records.merge(batch_df, bitwise_not("ingest_seq"), batch_id)
        valid_df = earliest_records.signed_changes(batch_id).filter("faultless")
        deltas_df = valid_df.select(
            "filing_quarter", "sign", "capital_sought", "capital_closed"
        )
        apply_deltas_to_totals(totals, deltas_df, "total_filings", batch_id)

    candidates_df = standardise(raw_df, as_of).select(
        *DUPLICATE_KEY,
        "ingest_seq",
        (issue_count(row_rules().values()) == 0).alias("faultless"),
        to_money(col("total_offering_amount")).alias("capital_sought"),
        to_money(col("amount_sold")).alias("capital_closed"),
    )
    run_stream(candidates_df, process_batch, store_path, interval)
    return totals.read()
