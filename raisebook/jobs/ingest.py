"""Ingestion jobs that build the raw filings table from search pages, files or synthetic data."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from raisebook.operators import synthesis
from raisebook.operators.hits import extract_filings_for_period
from raisebook.sources import filing_files, issuer_profiles, quarantine, search_pages
from raisebook.sources.folders import require_disjoint_paths
from raisebook.sources.landing import read_feed
from raisebook.sources.stage_tables import write_stage
from raisebook.workspace import staged

SEARCH_PERIOD = (dt.date(2022, 1, 1), dt.date(2024, 12, 31))


def ingest_search_pages(pages: DataFrame, quarantine_path: str) -> DataFrame:
    """Parse search pages once, quarantine invalid pages and return the numbered hits."""
    parsed = staged(search_pages.parse_pages(pages), "parsed-pages")
    quarantine.write_rejected(search_pages.get_rejected_pages(parsed), quarantine_path)
    return search_pages.get_numbered_hits(parsed)


def ingest_csv_files(files: DataFrame, quarantine_path: str) -> DataFrame:
    """Parse delivered CSV files once, quarantine malformed records and return the valid ones."""
    parsed = staged(
        quarantine.retain_rejected_text(filing_files.parse_files(files)),
        "parsed-records",
    )
    quarantine.write_rejected(
        filing_files.get_rejected_records(parsed), quarantine_path
    )
    return quarantine.get_accepted(parsed)


def ingest_profiles(fetches: DataFrame, quarantine_path: str) -> DataFrame:
    """Parse issuer documents once, quarantine invalid ones and return the current profiles."""
    parsed = staged(issuer_profiles.parse_fetches(fetches), "parsed-profiles")
    quarantine.write_rejected(
        issuer_profiles.get_rejected_fetches(parsed), quarantine_path
    )
    return issuer_profiles.get_current_profiles(parsed)


def acquire(
    spark: SparkSession,
    pages_path: str,
    raw_path: str,
    quarantine_path: str,
    *,
    period: tuple[dt.date, dt.date] = SEARCH_PERIOD,
    with_fund_fields: bool = False,
    file_format: str = "parquet",
) -> DataFrame:
    """Overwrite the raw table with the Form D filings in `period` from landed search pages.

    Only filings with an issuer name are included. Search hits have no fund fields, so
    `with_fund_fields` backfills synthetic values for downstream stages to process.
    """
    require_disjoint_paths(spark, pages_path, raw_path, quarantine_path)
    hits = ingest_search_pages(
        read_feed(spark, pages_path, "search_pages"), quarantine_path
    )
    filings = extract_filings_for_period(hits, *period)
    if with_fund_fields:
        filings = synthesis.backfill_fund_fields(filings, "ingest_seq")
    return write_stage(filings, raw_path, file_format)


def load_files(files: DataFrame, raw_path: str, quarantine_path: str) -> DataFrame:
    """Overwrite the raw table with well-formed records from delivered files, in arrival order."""
    return write_stage(
        filing_files.with_ingest_seq(ingest_csv_files(files, quarantine_path)), raw_path
    )


def generate_synthetic_filings(
    ids: DataFrame, raw_path: str, *, seed: int = 2024, file_format: str = "parquet"
) -> DataFrame:
    """Overwrite the raw table with a synthetic filing per `ingest_seq`, with injected defects."""
    dirty_filings = synthesis.inject_defects(
        synthesis.generate_filings(ids, seed), seed
    )
    return write_stage(
        dirty_filings.drop(*synthesis.DEFECT_MARKER_COLUMNS), raw_path, file_format
    )
