"""Data quality rules, and quality tiers based on the number of rules a filing fails."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    element_at,
    get,
    least,
    lit,
    when,
)

from raisebook.functions.dates import calendar_columns
from raisebook.functions.labels import (
    ASSET_CLASSES,
    OTHER,
    UNCLASSIFIED,
    fund_size_bucket,
    investor_bucket,
)
from raisebook.functions.text import is_not_blank
from raisebook.operators.duplicates import (
    DUPLICATE_KEY,
    flag_duplicates,
    deduplicate_filings,
)
from raisebook.operators.outliers import flag_outliers
from raisebook.scaling.rows import with_column_evaluated_once

CLEAN = "Clean"

# Tiers for zero, one, two, and three or more failed rules.
TIERS = (CLEAN, "Minor Issues", "Multiple Issues", "Critical Issues")

RULE_NAMES = (
    "missing_issuer_name",
    "missing_offering_amount",
    "zero_offering_amount",
    "amount_exceeds_offering",
    "zero_investors",
    "duplicate_filing",
    "outlier_offering_amount",
    "missing_exemption_type",
    "unclassified_fund_type",
)

# Table-level rules, mapped to the flag columns that the cleaning step computes for them.
TABLE_RULES = {
    "duplicate_filing": "is_duplicate",
    "outlier_offering_amount": "is_outlier_offering",
}

_METRIC_COLUMNS = (
    "ingest_seq",
    "filing_date",
    "total_offering_amount",
    "amount_sold",
    "pct_capital_raised",
    "num_investors",
)


def row_rules() -> dict[str, Column]:
    """Return the row-level rules for standardised filings as non-null boolean columns.

    The rules overlap intentionally: a missing offering amount fails two or three of them.
    """
    offering = coalesce("total_offering_amount", lit(0.0))
    return {
        "missing_issuer_name": ~is_not_blank(col("issuer_name")),
        "missing_offering_amount": col("total_offering_amount").isNull(),
        "zero_offering_amount": offering == 0,
        "amount_exceeds_offering": coalesce("amount_sold", lit(0.0)) > offering,
        "zero_investors": coalesce("num_investors", lit(0)) == 0,
        "missing_exemption_type": ~is_not_blank(col("federal_exemption")),
        "unclassified_fund_type": coalesce("fund_type", lit(OTHER)).isin(
            OTHER, UNCLASSIFIED
        ),
    }


def issue_count(flags: Iterable[Column]) -> Column:
    return sum((flag.cast("int") for flag in flags), lit(0))


def flag_filings(
    cleaned: DataFrame, extra_rules: Mapping[str, Column] | None = None
) -> DataFrame:
    """Append one flag per rule, `has_any_issue` and `quality_tier` to the cleaned table.

    A table-level rule is false if its flag column from the cleaning step is missing.
    `extra_rules` count towards the tier in the same way as the standard rules.
    """
    extra_flags = {
        name: rule.eqNullSafe(True) for name, rule in (extra_rules or {}).items()
    }
    tiered = _with_quality_tier(
        cleaned.withColumns(row_rules() | extra_flags), [*RULE_NAMES, *extra_flags]
    )
    new_columns = [*RULE_NAMES, *extra_flags, "has_any_issue", "quality_tier"]
    return tiered.select(
        *[name for name in cleaned.columns if name not in new_columns], *new_columns
    )


def audit_filings(filings: DataFrame, outlier_threshold: float | None) -> DataFrame:
    """Clean and audit standardised filings in one plan, for callers that select few columns.

    Row-level rules are evaluated before the shuffle, so Spark shuffles their boolean flags
    instead of the string columns they check.
    """
    return _with_quality_tier(
        flag_duplicates(_with_row_flags(filings, outlier_threshold)), RULE_NAMES
    )


def audit_without_duplicate_check(
    filings: DataFrame, outlier_threshold: float | None
) -> DataFrame:
    """Audit filings like `audit_filings`, but skip the duplicate rule to avoid a shuffle."""
    return _with_quality_tier(_with_row_flags(filings, outlier_threshold), RULE_NAMES)


def get_clean_filings(filings: DataFrame, outlier_threshold: float | None) -> DataFrame:
    """Return the Clean rows of `audit_filings`, filtering out failing rows before the join."""
    audited = audit_without_duplicate_check(filings, outlier_threshold)
    audited = with_column_evaluated_once(audited, "has_any_issue", col("has_any_issue"))
    valid_filings = audited.filter("NOT has_any_issue").withColumn(
        "quality_tier", lit(CLEAN)
    )
    return flag_duplicates(valid_filings, among=filings).filter("NOT is_duplicate")


def get_clean_metrics(filings: DataFrame, outlier_threshold: float | None) -> DataFrame:
    """Return the duplicate key, metrics and labels of Clean rows, with one shuffle and no join.

    A Clean row is always the first in its duplicate group, so the other rows can be dropped.
    String values would force a sort-based aggregation, so only numeric values are aggregated
    and the labels are recomputed afterwards.
    """
    asset_classes = lit([*ASSET_CLASSES, OTHER])
    metrics = audit_without_duplicate_check(filings, outlier_threshold).select(
        *DUPLICATE_KEY,
        *_METRIC_COLUMNS,
        "has_any_issue",
        array_position(asset_classes, col("asset_class_group"))
        .cast("int")
        .alias("class_no"),
    )
    labels = calendar_columns(col("filing_date")) | {
        "asset_class_group": element_at(asset_classes, col("class_no")),
        "fund_size_bucket": fund_size_bucket(col("total_offering_amount")),
        "investor_bucket": investor_bucket(col("num_investors")),
        "quality_tier": lit(CLEAN),
    }
    deduplicated = deduplicate_filings(metrics).filter("NOT has_any_issue")
    return deduplicated.withColumns(labels).drop("class_no")


def filter_clean_tier(filings: DataFrame) -> DataFrame:
    """Return the filings that pass every rule, which are the input to the market reports."""
    return filings.filter(col("quality_tier") == CLEAN)


def severity(rate_pct: Column) -> Column:
    """Map a rule's failure rate to a severity level, or null if the rate is null."""
    return (
        when(rate_pct > 10, "HIGH")
        .when(rate_pct > 3, "MEDIUM")
        .when(rate_pct <= 3, "LOW")
    )


def _with_row_flags(filings: DataFrame, outlier_threshold: float | None) -> DataFrame:
    """Add the outlier flag and the row-level rule flags, but not the duplicate flag."""
    return flag_outliers(filings, outlier_threshold).withColumns(row_rules())


def _with_quality_tier(filings: DataFrame, rule_names: Iterable[str]) -> DataFrame:
    """Add the table-level rule flags and assign a tier. Row-level flags must already exist."""
    table_flags = {
        name: col(flag) if flag in filings.columns else lit(False)
        for name, flag in TABLE_RULES.items()
    }
    num_issues = issue_count(col(name) for name in rule_names)
    tier = get(lit(list(TIERS)), least(num_issues, lit(len(TIERS) - 1)))
    return filings.withColumns(table_flags).withColumns(
        {"has_any_issue": num_issues > 0, "quality_tier": tier}
    )
