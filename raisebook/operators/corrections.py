"""Corrections from refetched filings: resolving the current version and measuring the impact."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from raisebook.functions.dates import parse_date
from raisebook.functions.numbers import to_money
from raisebook.operators.cleaning import clean, standardise, replace_null_tokens
from raisebook.operators.quality import flag_filings
from raisebook.scaling.joins import lookup_join
from raisebook.scaling.ordering import with_row_index
from raisebook.scaling.rows import top_row_per_key
from raisebook.schemas import CLEANING_INPUTS, TEXT_FIELDS
from raisebook.workspace import staged

ABSENT = "Absent"


def to_filing_versions(records: DataFrame) -> DataFrame:
    """Project raw filings or updates onto a common schema; an ID column a feed lacks is null."""
    id_cols = [
        (col(name) if name in records.columns else lit(None)).cast("long").alias(name)
        for name in ("ingest_seq", "update_id")
    ]
    key, *fields = TEXT_FIELDS
    return replace_null_tokens(records).select(key, *id_cols, "landed_at", *fields)


def version_precedence() -> Column:
    """Order versions by `landed_at`. On a tie, updates outrank raw rows (null `update_id`)."""
    return struct("landed_at", "update_id", "ingest_seq")


def monthly_contributions(signed_versions: DataFrame, as_of: dt.date) -> DataFrame:
    """Return the month and asset class deltas of added (`sign` 1) and retracted (-1) versions."""
    return standardise(signed_versions, as_of).select(
        "filing_month",
        "asset_class_group",
        "sign",
        to_money(col("total_offering_amount")).alias("capital_sought"),
        to_money(col("amount_sold")).alias("capital_closed"),
    )


def as_of_shift_contributions(
    versions: DataFrame, old_as_of: dt.date, as_of: dt.date
) -> DataFrame:
    """Return the deltas from moving the as-of date: additions if forward, retractions if back."""
    after_earlier_date = versions.filter(
        parse_date(col("filing_date")) > min(old_as_of, as_of)
    )
    signed_versions = after_earlier_date.withColumn(
        "sign", lit(1 if as_of > old_as_of else -1)
    )
    return monthly_contributions(signed_versions, max(old_as_of, as_of))


def apply_filing_updates(raw: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert updates into the raw filings as a full refresh would, adding each row's `row_kind`.

    A filing's latest update replaces each of its raw rows that did not land after it. Filings that
    appear only in updates are appended, with `ingest_seq` continuing from the last raw row.
    """
    key = "accession_number"
    keyed_updates = to_filing_versions(updates).filter(col(key).isNotNull())
    latest_updates = staged(
        top_row_per_key(keyed_updates, [key], version_precedence()), "latest-updates"
    )

    replacements = latest_updates.select(
        key, struct("landed_at", *TEXT_FIELDS).alias("update")
    )
    is_replaced = col("update.landed_at") >= col("landed_at")
    merged = lookup_join(raw, replacements, [key], spread_by="ingest_seq").select(
        "ingest_seq",
        when(is_replaced, "replaced").otherwise("untouched").alias("row_kind"),
        *[
            when(is_replaced, col("update")[n]).otherwise(col(n)).alias(n)
            for n in TEXT_FIELDS
        ],
    )

    new_filings = latest_updates.join(raw.select(key).distinct(), key, "left_anti")
    next_seq = (raw.agg(F.max("ingest_seq")).first()[0] or 0) + 1
    # Decimals are slower to shuffle, so they are used only if a long might overflow.
    start_seq = lit(next_seq if next_seq < 2**62 else Decimal(next_seq))
    appended = with_row_index(new_filings, ["update_id"], "place").select(
        (start_seq + col("place")).alias("ingest_seq"),
        lit("appended").alias("row_kind"),
        *TEXT_FIELDS,
    )
    return merged.unionByName(appended)


def count_tier_transitions(
    raw: DataFrame, updates: DataFrame, as_of: dt.date
) -> DataFrame:
    """Count filings by their quality tier before and after a full refresh.

    Duplicate flags and the outlier threshold are recomputed, so untouched filings can change tier.
    """
    refreshed = staged(
        apply_filing_updates(raw, updates).select("row_kind", *CLEANING_INPUTS),
        "refreshed-filings",
    )

    def compute_tiers(filings: DataFrame, output_col: str) -> DataFrame:
        flagged = flag_filings(clean(filings, as_of))
        return flagged.select("ingest_seq", col("quality_tier").alias(output_col))

    return (
        refreshed.select("ingest_seq", "row_kind")
        .join(compute_tiers(raw, "tier_before"), "ingest_seq", "left")
        .join(compute_tiers(refreshed, "tier_after"), "ingest_seq", "left")
        .fillna(ABSENT, ["tier_before", "tier_after"])
        .groupBy("row_kind", "tier_before", "tier_after")
        .agg(count("*").alias("record_count"))
    )
