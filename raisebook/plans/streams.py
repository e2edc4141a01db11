"""Streaming jobs that read from the landing folder.

Each job processes the available input and returns its result table. Rerunning with the same
`output_dir` processes only new data. If `interval` is set, the job runs continuously.
"""

from pyspark.sql import DataFrame, SparkSession

from raisebook.functions.dates import AsOfDate
from raisebook.plans import inputs
from raisebook.plans.inputs import AS_OF
from raisebook.sources.landing import stream_landed
from raisebook.streaming import corrections, duplicates, ingest, issuers, monitor


def stream_acquire_filings(
    spark: SparkSession,
    data_dir: str,
    as_of: AsOfDate = AS_OF,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain a table with one row per filing, updated as search pages arrive."""
    search_pages = stream_landed(spark, data_dir, "search_pages")
    output_root = inputs.output(spark, output_dir).root
    return ingest.stream_search_pages(search_pages, output_root, as_of, interval)


def stream_standardise_filings(
    spark: SparkSession,
    data_dir: str,
    as_of: AsOfDate = AS_OF,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Standardise and validate CSV records as they arrive, quarantining the unusable ones."""
    filing_files = stream_landed(spark, data_dir, "filing_files")
    output_root = inputs.output(spark, output_dir).root
    return ingest.stream_filing_files(
        filing_files, output_root, as_of, interval
    ).select(
        "file_id",
        "record_no",
        "accession_number",
        "issuer_name",
        "issuer_name_clean",
        "filing_date",
        "filing_quarter",
        "federal_exemption",
        "asset_class_group",
        "total_offering_amount",
        "amount_sold",
        "num_investors",
        "row_issues",
    )


def stream_duplicate_groups(
    spark: SparkSession,
    data_dir: str,
    as_of: AsOfDate = AS_OF,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track every group of duplicate filings, along with its first occurrence."""
    raw_filings = stream_landed(spark, data_dir, "raw_filings")
    output_root = inputs.output(spark, output_dir).root
    return duplicates.follow_duplicate_groups(raw_filings, output_root, as_of, interval)


def stream_quarterly_totals(
    spark: SparkSession,
    data_dir: str,
    as_of: AsOfDate = AS_OF,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain a provisional quarterly report that excludes duplicate and invalid filings."""
    raw_filings = stream_landed(spark, data_dir, "raw_filings")
    output_root = inputs.output(spark, output_dir).root
    return duplicates.follow_quarterly_totals(raw_filings, output_root, as_of, interval)


def stream_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    as_of: AsOfDate = AS_OF,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Monitor rejected dates, late arrivals and rule violations over seven-day sliding windows."""
    raw_filings = stream_landed(spark, data_dir, "raw_filings")
    output_root = inputs.output(spark, output_dir).root
    return monitor.stream_feed_health(raw_filings, output_root, as_of, interval)


def stream_latest_issuer_filing(
    spark: SparkSession,
    data_dir: str,
    as_of: AsOfDate = AS_OF,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain a directory of each issuer's latest filing, filing count and industry."""
    raw_filings = stream_landed(spark, data_dir, "raw_filings")
    profiles = inputs.load_profiles(spark, data_dir)
    output_root = inputs.output(spark, output_dir).root
    return issuers.stream_issuer_directory(
        raw_filings, profiles, output_root, as_of, interval
    )


def stream_filing_bursts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Detect bursts of three or more deliveries from one issuer, with gaps of at most 14 days."""
    raw_filings = stream_landed(spark, data_dir, "raw_filings")
    return issuers.stream_bursts(
        raw_filings, inputs.output(spark, output_dir).root, interval
    )


def stream_match_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Match refetched filings to the deliveries they correct and list the changed fields."""
    raw_filings = stream_landed(spark, data_dir, "raw_filings")
    updates = stream_landed(spark, data_dir, "filing_updates")
    output_root = inputs.output(spark, output_dir).root
    return corrections.stream_corrections(raw_filings, updates, output_root, interval)
