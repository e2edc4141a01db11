"""Enrich and reconcile filings with issuer profiles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    posexplode,
    when,
)

from raisebook.functions import labels
from raisebook.functions.numbers import to_billions, percent
from raisebook.functions.text import issuer_id
from raisebook.operators.quality import filter_clean_tier
from raisebook.scaling.joins import lookup_join
from raisebook.scaling.rows import top_row_per_key
from raisebook.workspace import checkpoint_rows


def classify_issuer_industries(profiles: DataFrame) -> DataFrame:
    """Classify each issuer's industry, so keywords are matched once per issuer, not per filing."""
    return profiles.select(
        col("cik").alias("issuer_id"),
        labels.industry(col("sic_description")).alias("industry"),
    )


def with_profile(filings: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add `issuer_id`, `has_profile` and SIC columns, and fill a missing state from the profile."""
    lookup = profiles.selectExpr(
        "cik AS issuer_id",
        "true AS has_profile",
        "state_of_incorporation AS profile_state",
        "sic_code",
        "sic_description",
    )
    filled_cols = {
        "has_profile": col("has_profile").isNotNull(),
        "state_of_incorporation": coalesce("state_of_incorporation", "profile_state"),
    }
    return (
        _join_by_issuer(filings, lookup).withColumns(filled_cols).drop("profile_state")
    )


def with_industry(filings: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add `issuer_id` and `industry`, which defaults to `Unclassified` if there is no profile."""
    return _join_by_issuer(filings, classify_issuer_industries(profiles)).fillna(
        labels.UNCLASSIFIED, "industry"
    )


def _join_by_issuer(filings: DataFrame, issuer_lookup: DataFrame) -> DataFrame:
    """Join `issuer_lookup` to the filings on `issuer_id`.

    Filings without an accession number get null lookup columns, as their issuer is unreliable.
    """
    keyed = filings.withColumn("issuer_id", issuer_id(col("cik")))
    joined = lookup_join(keyed, issuer_lookup, ["issuer_id"], spread_by="ingest_seq")
    has_accession = col("accession_number").isNotNull()
    lookup_cols = [name for name in issuer_lookup.columns if name != "issuer_id"]
    return joined.withColumns(
        {name: when(has_accession, col(name)) for name in lookup_cols}
    )


def capital_by_industry(serving: DataFrame, profiles: DataFrame) -> DataFrame:
    """Sum Clean-tier capital by year and industry, pre-aggregating by issuer before the join."""
    issuer_totals = (
        filter_clean_tier(serving)
        .groupBy(
            "filing_year",
            issuer_id(col("cik")).alias("issuer_id"),
            col("accession_number").isNotNull().alias("trusted"),
        )
        .agg(
            count("*").alias("filings"), F.sum("total_offering_amount").alias("capital")
        )
    )
    industry = coalesce(when(col("trusted"), col("industry")), lit(labels.UNCLASSIFIED))
    capital = col("capital")
    year_capital = F.sum(capital).over(Window.partitionBy("filing_year"))
    return (
        issuer_totals.join(classify_issuer_industries(profiles), "issuer_id", "left")
        .groupBy("filing_year", industry.alias("industry"))
        .agg(
            F.sum("filings").alias("fund_count"),
            count_distinct("issuer_id").alias("issuer_count"),
            F.sum(capital).alias("capital"),
        )
        .withColumn("capital_raised_bn", to_billions(capital))
        .withColumn("pct_of_year_capital", percent(capital, year_capital))
        .drop("capital")
    )


def extract_listed_notices(profiles: DataFrame) -> DataFrame:
    """Return the notices listed in current profiles, keeping the first of any duplicates."""
    entries = arrays_zip(
        *[
            coalesce(f"listed.{key}", array()).alias(name)
            for key, name in (
                ("accessionNumber", "accession_number"),
                ("form", "listed_form"),
                ("filingDate", "listed_date"),
            )
        ]
    )
    notices = (
        profiles.select("cik", posexplode(entries).alias("place", "entry"))
        .select("cik", "place", "entry.*")
        .filter(
            col("listed_form").isin(*labels.NOTICE_FORMS)
            & (col("accession_number") != "")
        )
    )
    return top_row_per_key(notices, ["cik", "accession_number"], -col("place")).drop(
        "place"
    )


def reconcile_listed_notices(filings: DataFrame, profiles: DataFrame) -> DataFrame:
    """Reconcile the notices in profiles against the filings as `missing`, `matched` or `differs`.

    A match requires a single filing with the same accession number, issuer, form and date.
    """
    join_keys = ["cik", "accession_number", "listed_form", "listed_date"]
    variants = checkpoint_rows(
        filings.filter("accession_number IS NOT NULL")
        .groupBy(
            issuer_id(col("cik")).alias("cik"),
            "accession_number",
            col("form_type").alias("listed_form"),
            col("filing_date").cast("string").alias("listed_date"),
        )
        .agg(count("*").alias("agreeing"))
    )
    row_counts = variants.groupBy("accession_number").agg(
        F.sum("agreeing").alias("held_rows")
    )
    status = (
        when(col("held_rows").isNull(), "missing")
        .when(col("agreeing").isNull(), "differs")
        .otherwise("matched")
    )
    return (
        lookup_join(
            extract_listed_notices(profiles),
            row_counts,
            ["accession_number"],
            spread_by="cik",
        )
        .join(variants, join_keys, "left")
        .select(
            *join_keys,
            coalesce("held_rows", lit(0)).alias("held_rows"),
            status.alias("status"),
        )
    )
