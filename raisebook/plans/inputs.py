"""Input DataFrames shared by the plans, each computed from the landing directory."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from raisebook.jobs.layout import OutputLayout
from raisebook.operators.cleaning import (
    clean,
    compute_outlier_threshold,
    standardise,
    standardise_names,
    replace_null_tokens,
)
from raisebook.operators.quality import (
    get_clean_filings,
    get_clean_metrics,
    flag_filings,
    audit_filings,
    audit_without_duplicate_check,
)
from raisebook.operators.serving import conform_to_serving_schema
from raisebook.sources.issuer_profiles import get_current_profiles, parse_fetches
from raisebook.sources.landing import landed_path, read_landed
from raisebook.sources.stage_tables import read_raw
from raisebook.workspace import new_output_folder

# Default to the end of the last closed year, not the current date, so that plans are reproducible.
AS_OF = dt.date(2025, 12, 31)


def output(spark: SparkSession, output_dir: str | None) -> OutputLayout:
    return OutputLayout(output_dir or new_output_folder(spark))


def raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed filings. Only the columns needed for cleaning are required."""
    return read_raw(spark, landed_path(data_dir, "raw_filings"))


def load_raw_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all raw rows, replacing missing-value placeholders with null."""
    return replace_null_tokens(raw(spark, data_dir))


def load_with_name_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all raw rows, regardless of date, with the trimmed issuer name and name key."""
    return standardise_names(replace_null_tokens(raw(spark, data_dir), ["issuer_name"]))


def load_standardised(spark: SparkSession, data_dir: str, as_of: dt.date) -> DataFrame:
    """Load standardised filings without table-wide flags, which need a shuffle and extra passes."""
    return standardise(raw(spark, data_dir), as_of)


def cleaned(spark: SparkSession, data_dir: str, as_of: dt.date) -> DataFrame:
    return clean(raw(spark, data_dir), as_of)


def flagged(spark: SparkSession, data_dir: str, as_of: dt.date) -> DataFrame:
    return flag_filings(cleaned(spark, data_dir, as_of))


def load_audited(spark: SparkSession, data_dir: str, as_of: dt.date) -> DataFrame:
    """Load filings with their quality flags, for plans that aggregate the flags."""
    return audit_filings(*_load_audit_inputs(spark, data_dir, as_of))


def load_audited_without_duplicate_check(
    spark: SparkSession, data_dir: str, as_of: dt.date
) -> DataFrame:
    """Load filings with their quality flags, treating every filing as unique."""
    return audit_without_duplicate_check(*_load_audit_inputs(spark, data_dir, as_of))


def load_clean_serving(spark: SparkSession, data_dir: str, as_of: dt.date) -> DataFrame:
    """Load Clean-tier serving rows, for plans that need no other tier."""
    return conform_to_serving_schema(
        get_clean_filings(*_load_audit_inputs(spark, data_dir, as_of))
    )


def load_clean_metrics(spark: SparkSession, data_dir: str, as_of: dt.date) -> DataFrame:
    """Load Clean-tier serving rows in one scan, omitting IDs, name, fund type, form and state."""
    return conform_to_serving_schema(
        get_clean_metrics(*_load_audit_inputs(spark, data_dir, as_of))
    )


def serving(spark: SparkSession, data_dir: str, as_of: dt.date) -> DataFrame:
    return conform_to_serving_schema(flagged(spark, data_dir, as_of))


def load_serving_values(
    spark: SparkSession, data_dir: str, as_of: dt.date
) -> DataFrame:
    """Load serving rows without flags or tier, for plans that do not filter on quality."""
    return conform_to_serving_schema(load_standardised(spark, data_dir, as_of))


def load_profiles(
    spark: SparkSession, data_dir: str, *, with_listed_filings: bool = False
) -> DataFrame:
    fetches = read_landed(spark, data_dir, "issuer_profiles")
    return get_current_profiles(
        parse_fetches(fetches, with_listed_filings=with_listed_filings)
    )


def _load_audit_inputs(
    spark: SparkSession, data_dir: str, as_of: dt.date
) -> tuple[DataFrame, float | None]:
    filings = raw(spark, data_dir)
    return standardise(filings, as_of), compute_outlier_threshold(filings, as_of)
