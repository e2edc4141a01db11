"""Approximate aggregates from fixed-size sketches, for tables where exact ones are too costly."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    substring_index,
    try_divide,
    when,
)

from raisebook.operators.cleaning import filter_valid_issuers
from raisebook.operators.market import ALL

OFFERING_PERCENTILES = (25, 50, 75, 90, 99)

_SKETCH_KEY = ("asset_class_group", "filing_quarter")


def offering_quantiles(filings: DataFrame, sketch_size: int = 2_000) -> DataFrame:
    """Estimate percentiles of positive offerings per asset class, by quarter, by year and overall.

    Each offering is added to one quarterly KLL sketch, and those sketches are merged for longer
    periods. The default size keeps the rank error near 0.15%.
    """
    amount = col("total_offering_amount")
    quarterly_sketches = (
        filings.filter(amount > 0)
        .groupBy(*_SKETCH_KEY)
        .agg(
            count("*").alias("filing_count"),
            kll_sketch_agg_double(amount, sketch_size).alias("sketch"),
        )
    )
    period_sketches = (
        _explode_rollup_periods(quarterly_sketches)
        .groupBy("asset_class_group", "period")
        .agg(
            F.sum("filing_count").alias("filing_count"),
            kll_merge_agg_double("sketch", sketch_size).alias("sketch"),
        )
    )
    percentiles = {
        f"p{pct}": kll_sketch_get_quantile_double("sketch", lit(pct / 100))
        for pct in OFFERING_PERCENTILES
    }
    return period_sketches.withColumns(percentiles).drop("sketch")


def build_issuer_sketches(filings: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Build a HyperLogLog sketch of issuer IDs for each quarter and asset class.

    At the default precision, each sketch takes at most 16 kB and has a standard error of 0.8%.
    """
    return (
        filter_valid_issuers(filings)
        .groupBy(*_SKETCH_KEY)
        .agg(
            count("*").alias("filing_count"),
            hll_sketch_agg(col("issuer_id").cast("long"), precision_bits).alias(
                "sketch"
            ),
        )
    )


def estimate_issuers_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct issuers by quarter, by year and overall, using only the sketches."""
    return _merge_issuer_sketches(_explode_rollup_periods(sketches))


def estimate_issuers_in_range(
    sketches: DataFrame, first_quarter: str, last_quarter: str
) -> DataFrame:
    """Estimate distinct issuers over an inclusive quarter range, such as `2023Q3` to `2024Q2`."""
    sketches_in_range = sketches.filter(
        col("filing_quarter").between(first_quarter, last_quarter)
    )
    return _merge_issuer_sketches(
        sketches_in_range.withColumn("period", lit(f"{first_quarter}-{last_quarter}"))
    )


def find_frequent_name_keys(filings: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the name keys that occur in at least `min_share` of the filings with a non-null key.

    The first pass finds a bounded set of candidates guaranteed to include every frequent key. The
    second counts only those candidates, so the long tail of other keys is never shuffled.
    """
    key = col("issuer_name_clean")
    keys = filings.select(key)
    candidates = keys.stat.freqItems(keys.columns, min_share / 2).first()[0]
    candidate_key = when(
        key.isin([name for name in candidates if name is not None]), key
    )
    counts = keys.groupBy(candidate_key.alias("issuer_name_clean")).agg(
        count(key).alias("estimated_rows")
    )
    return counts.withColumn("total_rows", expr("sum(estimated_rows) OVER ()")).filter(
        key.isNotNull() & (try_divide("estimated_rows", "total_rows") >= min_share)
    )


def _explode_rollup_periods(quarterly_sketches: DataFrame) -> DataFrame:
    year = substring_index("filing_quarter", "Q", 1)
    return quarterly_sketches.withColumn(
        "period", explode(array("filing_quarter", year, lit(ALL)))
    )


def _merge_issuer_sketches(period_sketches: DataFrame) -> DataFrame:
    return (
        period_sketches.withColumn(
            "asset_class_group", explode(array("asset_class_group", lit(ALL)))
        )
        .groupBy("asset_class_group", "period")
        .agg(
            F.sum("filing_count").alias("filing_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("issuer_estimate"),
        )
    )
