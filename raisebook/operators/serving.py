"""Conform flagged filings to the serving schema and run post-load checks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    struct,
)

from raisebook.functions.numbers import MONEY_TYPE, percent, to_money
from raisebook.functions.text import null_if_empty
from raisebook.scaling.rows import split_generated_code
from raisebook.schemas import SERVING_TYPES

_FLAG_COLUMNS = ("is_duplicate", "is_outlier_offering")


def conform_to_serving_schema(filings: DataFrame) -> DataFrame:
    """Select the serving columns and cast them to their serving types.

    Strings are truncated to their column width, amounts are rounded to cents and flags become
    0 or 1. Columns missing from `filings` default to null, or to 0 for flags.
    """
    input_columns = set(filings.columns)
    columns = [
        _conform_column(
            name, col(name) if name in input_columns else lit(None), dtype
        ).alias(name)
        for name, dtype in SERVING_TYPES.items()
    ]
    return split_generated_code(filings).select(*columns)


def _conform_column(name: str, value: Column, dtype: str) -> Column:
    if dtype.startswith("varchar"):
        width = int(dtype.removeprefix("varchar(").removesuffix(")"))
        return null_if_empty(value.cast("string").substr(1, width))
    if dtype == MONEY_TYPE:
        return to_money(value.cast("double"))
    if name in _FLAG_COLUMNS:
        return coalesce(value.cast(dtype), lit(0))
    return value.cast(dtype)


def load_summary(serving: DataFrame) -> DataFrame:
    """Return the row count per quality tier, with the table's total row count and date range."""
    tier_stats = serving.groupBy("quality_tier").agg(
        count("*").alias("record_count"),
        F.min("filing_date").alias("first"),
        F.max("filing_date").alias("last"),
    )
    global_window = Window.partitionBy()
    return tier_stats.select(
        "quality_tier",
        "record_count",
        F.sum("record_count").over(global_window).alias("total_records"),
        F.min("first").over(global_window).alias("first_filing_date"),
        F.max("last").over(global_window).alias("last_filing_date"),
    ).orderBy(desc("record_count"), "quality_tier")


def field_completeness_check(serving: DataFrame) -> DataFrame:
    """Return missing counts and completeness for four key fields, least complete first.

    An investor count of 0 is treated as missing; a negative one is neither missing nor complete.
    """
    num_investors = coalesce("num_investors", lit(0))
    checks = {
        name: (col(name).isNull(), col(name).isNotNull())
        for name in ("total_offering_amount", "federal_exemption", "pct_capital_raised")
    } | {"num_investors": (num_investors == 0, num_investors > 0)}
    total = count("*")
    field_structs = [
        struct(
            lit(name).alias("field_name"),
            total.alias("total_records"),
            count_if(is_missing).alias("missing_count"),
            percent(count_if(is_complete), total).alias("completeness_pct"),
        )
        for name, (is_missing, is_complete) in checks.items()
    ]
    field_stats = serving.agg(array(*field_structs).alias("fields")).select(
        inline("fields")
    )
    return field_stats.orderBy("completeness_pct", "field_name")
