"""Plans for issuer profiles, filing timelines, entity resolution and co-filer networks."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from raisebook.jobs import incremental, ingest
from raisebook.operators import entities, issuers, profile_history, timelines
from raisebook.operators.cofilers import CofilerNetwork
from raisebook.plans import inputs
from raisebook.plans.inputs import AS_OF
from raisebook.sources.issuer_profiles import (
    PROFILE_ATTRIBUTES,
    deduplicate_fetches,
    parse_fetches,
)
from raisebook.sources.landing import read_landed
from raisebook.sources.search_pages import get_unnumbered_hits


def scan_issuer_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the current profile for each issuer and quarantine invalid fetches."""
    fetches = read_landed(spark, data_dir, "issuer_profiles")
    return ingest.ingest_profiles(fetches, inputs.output(spark, output_dir).quarantine)


def enrich_issuer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each filing with its issuer's current profile, using it to fill a missing state."""
    filings = inputs.load_raw_text(spark, data_dir)
    enriched = issuers.with_profile(filings, inputs.load_profiles(spark, data_dir))
    return enriched.select(
        "ingest_seq", "issuer_id", "has_profile", *PROFILE_ATTRIBUTES
    )


def classify_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each filing's industry from keywords in its issuer's activity description."""
    filings = inputs.load_raw_text(spark, data_dir)
    classified = issuers.with_industry(filings, inputs.load_profiles(spark, data_dir))
    return classified.select("ingest_seq", "industry")


def capital_by_industry(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Aggregate Clean-tier capital by year and issuer industry."""
    serving = inputs.load_clean_serving(spark, data_dir, as_of)
    return issuers.capital_by_industry(serving, inputs.load_profiles(spark, data_dir))


def reconcile_profile_filings(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Reconcile notices listed in profiles against the filings: matched, missing or mismatched."""
    profiles = inputs.load_profiles(spark, data_dir, with_listed_filings=True)
    return issuers.reconcile_listed_notices(
        inputs.load_standardised(spark, data_dir, as_of), profiles
    )


def issuer_profile_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the landed fetches into the history table of each issuer's state and activity."""
    fetches = read_landed(spark, data_dir, "issuer_profiles")
    return incremental.merge_profile_fetches(
        fetches, inputs.output(spark, output_dir).root
    ).read()


def industry_as_of_filing(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each filing's point-in-time industry, using only data known on the filing date."""
    fetches = parse_fetches(read_landed(spark, data_dir, "issuer_profiles"))
    history = profile_history.build_profile_versions(deduplicate_fetches(fetches))
    filings = inputs.load_standardised(spark, data_dir, as_of)
    return profile_history.industry_as_of_filing(filings, history)


def link_amendments(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Link each amendment to the latest original notice with the same issuer and exemption."""
    return timelines.link_amendments(inputs.load_standardised(spark, data_dir, as_of))


def net_new_capital(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute net new capital sold per quarter and asset class, counting restated totals once."""
    return timelines.net_new_capital(inputs.load_standardised(spark, data_dir, as_of))


def time_to_close(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Compute closed offering counts and median days to close per vintage year and asset class."""
    return timelines.time_to_close(inputs.load_standardised(spark, data_dir, as_of))


def issuer_retention(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute yearly issuer retention, with cohorts by first filing year."""
    return timelines.issuer_retention(
        inputs.load_standardised(spark, data_dir, as_of), as_of.year
    )


def issuer_trailing_activity(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """For each filing, compute its issuer's filing count and capital sought in the prior 365 days."""
    return timelines.trailing_activity(
        inputs.load_serving_values(spark, data_dir, as_of)
    )


def resolve_issuer_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve issuer IDs into entities based on shared name keys."""
    return entities.resolve_entities(inputs.load_with_name_keys(spark, data_dir))


def cofiler_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group issuers into fund families: the connected components of the co-filer graph."""
    return _load_cofiler_network(spark, data_dir).families()


def cofiler_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each co-filer's PageRank, which highlights master funds and platforms."""
    return _load_cofiler_network(spark, data_dir).influence()


def _load_cofiler_network(spark: SparkSession, data_dir: str) -> CofilerNetwork:
    pages = read_landed(spark, data_dir, "search_pages")
    return CofilerNetwork.of(get_unnumbered_hits(pages, "ciks"))
