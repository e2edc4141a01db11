"""Streaming ingestion of search pages and filing files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, struct, when

from raisebook.functions import dates
from raisebook.operators.cleaning import standardise
from raisebook.operators.hits import parse_notices, flatten_hits
from raisebook.operators.quality import issue_count, row_rules
from raisebook.sources import filing_files, quarantine, search_pages
from raisebook.sources.batch_log import BatchLog
from raisebook.sources.keyed_table import KeyedTable
from raisebook.streaming.runner import run_stream
from raisebook.workspace import cached


def open_acquired_filings(spark: SparkSession, store_path: str) -> KeyedTable:
    return KeyedTable(spark, f"{store_path}/filings", ["accession_number"])


def open_standardised_filings(spark: SparkSession, store_path: str) -> BatchLog:
    return BatchLog(spark, f"{store_path}/filings")


def open_quarantine(spark: SparkSession, store_path: str) -> BatchLog:
    return BatchLog(spark, f"{store_path}/quarantine")


def stream_search_pages(
    pages_df: DataFrame,
    store_path: str,
    as_of: dates.AsOfDate,
    interval: str | None = None,
) -> DataFrame:
    """Upsert each filing from its last hit on the latest valid page, and return the table."""
    table = open_acquired_filings(pages_df.sparkSession, store_path)
    quarantine_log = open_quarantine(pages_df.sparkSession, store_path)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            quarantine_log.append(search_pages.get_rejected_pages(batch_df), batch_id)
            hits_df = search_pages.explode_hits(
                quarantine.get_accepted(batch_df), "page_id"
            )
            notices_df = parse_notices(
                flatten_hits(hits_df, "page_id", "hit_no")
            ).filter(
                col("accession_number").isNotNull() & (col("filing_date") <= as_of)
            )
            reordered_df = notices_df.select(
                *dict.fromkeys([*table.keys, *notices_df.columns])
            )
            table.merge(reordered_df, struct("page_id", "hit_no"), batch_id)

    run_stream(search_pages.parse_pages(pages_df), process_batch, store_path, interval)
    return table.read()


def stream_filing_files(
    files_df: DataFrame,
    store_path: str,
    as_of: dates.AsOfDate,
    interval: str | None = None,
) -> DataFrame:
    """Append each record to the standardised table or the quarantine, and return the table.

    `row_issues` counts violations of row-level rules only; cross-row checks are not applied.
    """
    table = open_standardised_filings(files_df.sparkSession, store_path)
    quarantine_log = open_quarantine(files_df.sparkSession, store_path)
    row_issues = issue_count(row_rules().values())

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            quarantine_log.append(filing_files.get_rejected_records(batch_df), batch_id)
            filings_df = standardise(quarantine.get_accepted(batch_df), as_of)
            table.append(filings_df.withColumn("row_issues", row_issues), batch_id)

    status = dates.date_status(dates.parse_date(col("filing_date")), as_of)
    reason = coalesce(
        "reason", when(status != dates.KEPT, concat(status, lit("_date")))
    )
    records_df = quarantine.retain_rejected_text(
        filing_files.parse_files(files_df).withColumn("reason", reason)
    )
    run_stream(records_df, process_batch, store_path, interval)
    return table.read().drop("batch")
