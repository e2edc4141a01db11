"""Issuer profile history (SCD Type 2) and point-in-time lookups."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_add, lit, struct

from raisebook.functions import labels
from raisebook.functions.text import issuer_id
from raisebook.scaling.joins import as_of_join
from raisebook.scaling.ordering import with_ordered_columns
from raisebook.scaling.rows import top_row_per_key
from raisebook.sources.issuer_profiles import PROFILE_ATTRIBUTES


def build_profile_versions(snapshots: DataFrame) -> DataFrame:
    """Build SCD Type 2 versions from profile snapshots that are unique by `cik` and `fetched_at`.

    `valid_to` is exclusive, and null for an issuer's current version.
    """
    attributes = struct(*PROFILE_ATTRIBUTES)
    with_previous = with_ordered_columns(
        snapshots, ["fetched_at"], within=["cik"], previous={"before": attributes}
    )
    changes = with_previous.filter(~attributes.eqNullSafe(col("before"))).drop("before")
    versions = with_ordered_columns(
        changes,
        ["fetched_at"],
        within=["cik"],
        sum_before={"earlier": lit(1)},
        following={"valid_to": col("fetched_at")},
    )
    return versions.select(
        "cik",
        (col("earlier") + 1).cast("int").alias("version_no"),
        *PROFILE_ATTRIBUTES,
        col("fetched_at").alias("valid_from"),
        "valid_to",
    )


def industry_as_of_filing(filings: DataFrame, history: DataFrame) -> DataFrame:
    """Return each filing's profile version and industry as of 00:00 on its filing date."""
    fetch_date = col("valid_from").cast("date")
    is_after_midnight = col("valid_from") > fetch_date.cast("timestamp_ntz")
    effective_versions = history.select(
        col("cik").alias("issuer_id"),
        date_add(fetch_date, is_after_midnight.cast("int")).alias("filing_date"),
        "version_no",
        labels.industry(col("sic_description")).alias("industry"),
    )
    joined = as_of_join(
        filings.select(
            "ingest_seq", issuer_id(col("cik")).alias("issuer_id"), "filing_date"
        ),
        top_row_per_key(
            effective_versions, ["issuer_id", "filing_date"], col("version_no")
        ),
        ["issuer_id"],
        "filing_date",
        spread_by="ingest_seq",
    )
    return joined.drop("filing_date").fillna(labels.UNCLASSIFIED, "industry")
