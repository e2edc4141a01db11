"""Detect and resolve duplicate filings.

A duplicate has the same name key, quarter and exemption as a filing ingested earlier. The key can
be heavily skewed, so this module uses aggregations rather than window functions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    max_by,
    min_by,
    struct,
    when,
)

from raisebook.functions.labels import AMENDMENT
from raisebook.functions.numbers import to_money_total, to_money
from raisebook.functions.text import issuer_id
from raisebook.scaling.joins import lookup_join
from raisebook.workspace import checkpoint_rows, staged

DUPLICATE_KEY = ("issuer_name_clean", "filing_quarter", "federal_exemption")


def recency_order() -> Column:
    """Return a sort key that orders filings by date, breaking ties by ingestion order."""
    return struct("filing_date", "ingest_seq")


def get_first_arrivals(filings: DataFrame) -> DataFrame:
    return filings.groupBy(*DUPLICATE_KEY).agg(F.min("ingest_seq").alias("first_seq"))


def deduplicate_filings(filings: DataFrame) -> DataFrame:
    """Keep the first ingested filing for each duplicate key, using one scan and one shuffle.

    Each column is aggregated separately so that Spark can prune those unused downstream.
    """
    value_cols = [name for name in filings.columns if name not in DUPLICATE_KEY]
    first_values = [
        expr(f"min_by(`{name}`, ingest_seq) AS `{name}`") for name in value_cols
    ]
    return filings.groupBy(*DUPLICATE_KEY).agg(*first_values)


def flag_duplicates(filings: DataFrame, among: DataFrame | None = None) -> DataFrame:
    """Add `is_duplicate`, which is false only for the first ingested filing of each group.

    The join key is `ingest_seq`, which is unique, so the join has no skew. `among` optionally
    supplies the same filings in a form that is cheaper to aggregate.
    """
    groups = get_first_arrivals(filings if among is None else among)
    first_seqs = groups.select(col("first_seq").alias("_first_seq"))
    return (
        filings.join(first_seqs, col("ingest_seq") == col("_first_seq"), "left")
        .withColumn("is_duplicate", col("_first_seq").isNull())
        .drop("_first_seq")
    )


def link_duplicates(filings: DataFrame) -> DataFrame:
    """Map each filing to the first ingested in its group, with `first_seq` and `is_duplicate`."""
    keyed = staged(filings.select("ingest_seq", *DUPLICATE_KEY), "duplicate-keys")
    linked = lookup_join(
        keyed,
        get_first_arrivals(keyed),
        DUPLICATE_KEY,
        spread_by="ingest_seq",
        how="inner",
    )
    return linked.selectExpr(
        "ingest_seq", "first_seq", "ingest_seq <> first_seq AS is_duplicate"
    )


def summarise_duplicate_causes(filings: DataFrame) -> DataFrame:
    """Count duplicates by quarter and cause, and sum the capital they exclude from reports.

    Each duplicate is compared with the first ingested filing of its group. Causes are checked in
    order: same accession number, missing name key, unknown issuer, different issuer, amendment.

    `filings` must have the row-level quality checks applied. Only filings with no other issue
    contribute capital, since reports would exclude the rest even if they were not duplicates.
    """
    comparison_cols = ["accession_number", "issuer_id", "form_type"]
    offering = when(~col("has_any_issue"), to_money(col("total_offering_amount")))
    variants = checkpoint_rows(
        filings.withColumn("issuer_id", issuer_id(col("cik")))
        .groupBy(*DUPLICATE_KEY, *comparison_cols)
        .agg(
            F.min("ingest_seq").alias("first_seq"),
            min_by(offering, "ingest_seq").alias("first_offering"),
            count("*").alias("filings"),
            F.sum(offering).alias("capital"),
        )
    )
    first_filings = (
        variants.groupBy(*DUPLICATE_KEY)
        .agg(
            min_by(struct("first_seq", *comparison_cols), "first_seq").alias("leader"),
            F.sum("filings").alias("group_size"),
        )
        .filter("group_size > 1")
    )

    is_first = expr("first_seq = leader.first_seq")
    cause = (
        when(expr("accession_number = leader.accession_number"), "repeated_delivery")
        .when(expr("coalesce(issuer_name_clean, '') = ''"), "no_name_key")
        .when(expr("issuer_id IS NULL OR leader.issuer_id IS NULL"), "unknown_issuer")
        .when(expr("issuer_id <> leader.issuer_id"), "other_issuer")
        .when(col("form_type") == AMENDMENT, "amendment")
        .otherwise("further_notice")
    )
    retained_capital = to_money_total(F.sum(when(is_first, col("first_offering"))))
    return (
        lookup_join(
            variants, first_filings, DUPLICATE_KEY, spread_by="first_seq", how="inner"
        )
        .groupBy("filing_quarter", cause.alias("cause"))
        .agg(
            (F.sum("filings") - count_if(is_first)).alias("duplicates"),
            to_money_total(F.sum("capital") - retained_capital).alias("capital_sought"),
        )
        .filter("duplicates > 0")
    )


def consolidate_duplicates(filings: DataFrame) -> DataFrame:
    """Merge each group into one record, using the latest reported value of each numeric field.

    Filings without a name key cannot be distinguished from each other and are excluded.
    """

    def latest_value(name: str, is_reported: Column) -> Column:
        return max_by(name, when(is_reported, recency_order())).alias(name)

    groups = filings.groupBy(*DUPLICATE_KEY).agg(
        F.min("ingest_seq").alias("first_seq"),
        count("*").alias("filing_count"),
        max_by("issuer_name", recency_order()).alias("issuer_name"),
        F.max("filing_date").alias("last_filing_date"),
        latest_value("total_offering_amount", col("total_offering_amount").isNotNull()),
        latest_value("amount_sold", col("amount_sold").isNotNull()),
        latest_value("num_investors", col("num_investors") > 0),
    )
    other_cols = [name for name in groups.columns if name != "first_seq"]
    return groups.filter("issuer_name_clean <> ''").select("first_seq", *other_cols)
