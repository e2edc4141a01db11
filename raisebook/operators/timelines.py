"""Issuer time-series metrics: amendment linking, net new capital and trailing activity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    element_at,
    explode,
    expr,
    lag,
    lit,
    map_from_entries,
    median,
    min_by,
    sequence,
    struct,
    try_element_at,
    unix_date,
    when,
    year,
)

from raisebook.functions.dates import quarter_label
from raisebook.functions.labels import AMENDMENT, NOTICE_FORMS
from raisebook.functions.numbers import to_money_total, percent, to_money
from raisebook.operators.cleaning import filter_valid_issuers
from raisebook.scaling.joins import as_of_join, lookup_join
from raisebook.scaling.ordering import with_ordered_columns
from raisebook.scaling.rows import top_row_per_key

OFFERING_KEY = ("issuer_id", "federal_exemption")


def link_amendments(filings: DataFrame) -> DataFrame:
    """Link each amendment to its offering's latest original notice on or before its date."""
    return _link_to_originals(_get_unique_notices(filings)).select(
        "ingest_seq",
        "issuer_id",
        "original_seq",
        datediff("filing_date", "original_date").alias("days_since_original"),
    )


def net_new_capital(filings: DataFrame) -> DataFrame:
    """Compute net new capital sold per quarter and asset class.

    Amendments restate a running total, so each notice contributes only the delta from the previous
    notice in its chain. Amendments without an original form one chain per offering.
    """
    chains = (
        _build_amendment_chains(
            _get_unique_notices(filings, "asset_class_group", "amount_sold")
        )
        .drop("original_date")
        .withColumn("amount_sold", to_money(col("amount_sold")))
        .filter("amount_sold IS NOT NULL")
    )
    sold = col("amount_sold")
    with_previous = with_ordered_columns(
        chains,
        ["filing_date", "is_amendment", "ingest_seq"],
        within=[*OFFERING_KEY, "original_seq"],
        previous={"sold_before": sold},
    )
    quarter = quarter_label(col("filing_date")).alias("filing_quarter")
    return with_previous.groupBy(quarter, "asset_class_group").agg(
        count("*").alias("notice_count"),
        to_money_total(F.sum(sold)).alias("reported_sold"),
        to_money_total(F.sum(sold - coalesce("sold_before", lit(0)))).alias(
            "net_new_sold"
        ),
    )


def time_to_close(filings: DataFrame) -> DataFrame:
    """Compute closed offering counts and median days to close per vintage year and asset class.

    An offering is an original notice plus its amendments, and takes its year and class from the
    original. It closes with the first notice that reports a positive offering amount as fully sold.
    Most close on the day they are announced, so two medians are reported: one over all closed
    offerings and one over those that closed later.
    """
    sold_out = expr("amount_sold = total_offering_amount AND amount_sold > 0")
    notices = _get_unique_notices(
        filings.withColumn("sold_out", sold_out), "asset_class_group", "sold_out"
    )
    days_since_original = datediff("filing_date", "original_date")
    offerings = (
        _build_amendment_chains(notices)
        .filter("original_seq IS NOT NULL")
        .groupBy("original_seq", year("original_date").alias("vintage_year"))
        .agg(
            min_by("asset_class_group", "is_amendment").alias("asset_class_group"),
            F.min(when(col("sold_out"), days_since_original)).alias("days"),
        )
    )
    # An exact median keeps one counter per distinct value; the date range bounds that cardinality.
    days_if_closed_later = when(col("days") > 0, col("days"))
    return offerings.groupBy("vintage_year", "asset_class_group").agg(
        count("*").alias("offerings"),
        count_if(col("days") == 0).alias("closed_at_once"),
        count(days_if_closed_later).alias("closed_later"),
        percent(count("days"), count("*")).alias("closed_pct"),
        median("days").alias("median_days_to_close"),
        median(days_if_closed_later).alias("median_days_if_closed_later"),
    )


def issuer_retention(filings: DataFrame, last_year: int) -> DataFrame:
    """Compute yearly issuer retention through `last_year`, with cohorts by first filing year.

    Years in which a cohort has no active issuers are included with a count of 0.
    """
    counts_by_year = map_from_entries(collect_list(struct("filing_year", "count")))
    cohorts = (
        filter_valid_issuers(filings.filter(col("filing_year") <= last_year))
        .select("issuer_id", "filing_year")
        .distinct()
        .withColumn(
            "first_year", F.min("filing_year").over(Window.partitionBy("issuer_id"))
        )
        .groupBy("first_year", "filing_year")
        .count()
        .groupBy("first_year")
        .agg(counts_by_year.alias("by_year"))
    )
    years = sequence("first_year", lit(last_year))
    active_count = coalesce(try_element_at("by_year", col("filing_year")), lit(0))
    return cohorts.withColumn("filing_year", explode(years)).select(
        "first_year",
        "filing_year",
        active_count.alias("active_issuers"),
        percent(active_count, element_at("by_year", col("first_year"))).alias(
            "retained_pct"
        ),
    )


def trailing_activity(serving: DataFrame, days: int = 365) -> DataFrame:
    """For each filing, compute its issuer's filing count and capital sought in the prior `days`.

    The window runs over each issuer's daily totals, so the date range bounds the partition size.
    """
    filings = filter_valid_issuers(serving).withColumn("day", unix_date("filing_date"))
    issuer_window = Window.partitionBy("issuer_id").orderBy("day")
    trailing_window = issuer_window.rangeBetween(-days, -1)
    daily_activity = (
        filings.groupBy("issuer_id", "day")
        .agg(
            count("*").alias("filings"), F.sum("total_offering_amount").alias("capital")
        )
        .select(
            "issuer_id",
            "day",
            coalesce(F.sum("filings").over(trailing_window), lit(0)).alias(
                "prior_filings"
            ),
            to_money_total(F.sum("capital").over(trailing_window)).alias(
                "prior_capital"
            ),
            (col("day") - lag("day").over(issuer_window)).alias("days_since_previous"),
        )
    )
    return lookup_join(
        filings.select("ingest_seq", "issuer_id", "day"),
        daily_activity,
        ["issuer_id", "day"],
        spread_by="ingest_seq",
        how="inner",
    ).drop("day")


def _get_unique_notices(filings: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate originals and amendments by accession number, keeping the first ingested.

    Rows without an accession number or a valid issuer are dropped.
    """
    notices = (
        filter_valid_issuers(filings)
        .filter(
            col("accession_number").isNotNull() & col("form_type").isin(*NOTICE_FORMS)
        )
        .withColumn("is_amendment", col("form_type") == AMENDMENT)
        .select(
            "accession_number",
            "ingest_seq",
            *OFFERING_KEY,
            "filing_date",
            "is_amendment",
            *columns
        )
    )
    deduplicated = top_row_per_key(
        notices, ["accession_number"], bitwise_not("ingest_seq")
    )
    return deduplicated.drop("accession_number")


def _build_amendment_chains(notices: DataFrame) -> DataFrame:
    """Add `original_seq` and `original_date` to all notices; originals reference themselves."""
    originals = notices.filter("NOT is_amendment").withColumns(
        {"original_seq": col("ingest_seq"), "original_date": col("filing_date")}
    )
    return originals.unionByName(_link_to_originals(notices))


def _link_to_originals(notices: DataFrame) -> DataFrame:
    """Return amendments with `original_seq` and `original_date`, null if no original matches."""
    originals = (
        notices.filter("NOT is_amendment")
        .groupBy(*OFFERING_KEY, "filing_date")
        .agg(F.max("ingest_seq").alias("original_seq"))
        .withColumn("original_date", col("filing_date"))
    )
    amendments = notices.filter("is_amendment")
    return as_of_join(
        amendments, originals, OFFERING_KEY, "filing_date", spread_by="ingest_seq"
    )
