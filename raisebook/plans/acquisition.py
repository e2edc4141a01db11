"""Ingestion plans for search pages, delivered CSV files and synthetic data."""

from pyspark.sql import DataFrame, SparkSession

from raisebook.jobs import ingest
from raisebook.operators import hits, synthesis
from raisebook.plans import inputs
from raisebook.sources import issuer_profiles, quarantine, search_pages
from raisebook.sources.landing import landed_path, read_landed
from raisebook.workspace import staged


def acquire_filings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the search period's notices that have an issuer name to the raw table and return it."""
    layout = inputs.output(spark, output_dir)
    return ingest.acquire(
        spark, landed_path(data_dir, "search_pages"), layout.raw, layout.quarantine
    )


def scan_search_hits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return hits from each page's latest valid fetch in paging order; quarantine invalid pages."""
    pages = read_landed(spark, data_dir, "search_pages")
    return ingest.ingest_search_pages(
        pages, inputs.output(spark, output_dir).quarantine
    )


def flatten_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten hits into nine filing fields, parsing the issuer name and decoding the exemption."""
    pages = search_pages.parse_pages(read_landed(spark, data_dir, "search_pages"))
    return hits.flatten_hits(
        search_pages.get_numbered_hits(staged(pages, "parsed-pages")), "hit_seq"
    )


def search_resume_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each search was fully paginated and, if not, the offset to resume from."""
    pages = read_landed(spark, data_dir, "search_pages")
    return hits.find_resume_offsets(search_pages.parse_pages(pages, ["adsh"]))


def exemption_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report co-occurring exemption codes, which a filing's single label does not capture."""
    pages = read_landed(spark, data_dir, "search_pages")
    return hits.exemption_combinations(
        search_pages.get_unnumbered_hits(pages, "adsh", "items")
    )


def scan_filings_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse all delivered CSV files into string columns and quarantine malformed records."""
    files = read_landed(spark, data_dir, "filing_files")
    return ingest.ingest_csv_files(files, inputs.output(spark, output_dir).quarantine)


def fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted and rejected search page and issuer profile fetches, by rejection reason."""
    pages = search_pages.parse_pages(
        read_landed(spark, data_dir, "search_pages"), ["adsh"]
    )
    fetches = issuer_profiles.parse_fetches(
        read_landed(spark, data_dir, "issuer_profiles")
    )
    return quarantine.count_outcomes(
        {
            "search_pages": pages.select("page_id", "reason").distinct(),
            "issuer_profiles": fetches,
        }
    )


def backfill_fund_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate deterministic synthetic fund fields for every hit that has an issuer name."""
    named_hits = hits.drop_unnamed_hits(flatten_hits(spark, data_dir))
    return synthesis.backfill_fund_fields(named_hits.select("hit_seq"), "hit_seq")


def generate_filings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a synthetic dataset with one row per landed filing and no real values."""
    ids = inputs.raw(spark, data_dir).select("ingest_seq")
    return ingest.generate_synthetic_filings(ids, inputs.output(spark, output_dir).raw)


def inject_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject four types of labelled defects into a copy of the raw filings to test the audit."""
    filings = inputs.raw(spark, data_dir).select(
        "ingest_seq",
        "issuer_name",
        "total_offering_amount",
        "num_investors",
        "federal_exemption",
    )
    return synthesis.inject_defects(filings)
