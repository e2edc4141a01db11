"""Plans for the cleaning job and its individual steps."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from raisebook.jobs import stages
from raisebook.operators import cleaning, duplicates, near_names, outliers
from raisebook.plans import inputs
from raisebook.plans.inputs import AS_OF
from raisebook.schemas import CLEAN_COLUMNS
from raisebook.sources.landing import landed_path


def clean_filings(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the standardised filings with their duplicate and outlier flags, and read them back."""
    layout = inputs.output(spark, output_dir)
    cleaned = stages.clean(
        spark, landed_path(data_dir, "raw_filings"), layout.clean, as_of
    )
    return cleaned.select(*CLEAN_COLUMNS)


def normalise_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each filing's trimmed issuer name and normalised name key."""
    return inputs.load_with_name_keys(spark, data_dir).select(
        "ingest_seq", "issuer_name", "issuer_name_clean"
    )


def standardise_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each filing's parsed amounts, fraction raised and size bucket."""
    return cleaning.standardise_amounts(inputs.raw(spark, data_dir)).select(
        "ingest_seq",
        "total_offering_amount",
        "amount_sold",
        "pct_capital_raised",
        "fund_size_bucket",
    )


def standardise_dates(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each filing's date status (kept, invalid or future), date, year, quarter and month."""
    return cleaning.standardise_dates(inputs.raw(spark, data_dir), as_of).select(
        "ingest_seq",
        "status",
        "filing_date",
        "filing_year",
        "filing_quarter",
        "filing_month",
    )


def classify_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each filing's investor count, investor bucket and asset class."""
    classified = cleaning.classify(inputs.raw(spark, data_dir))
    return classified.select(
        "ingest_seq", "num_investors", "investor_bucket", "asset_class_group"
    )


def flag_duplicates(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Link each filing to the first one ingested with the same name key, quarter and exemption."""
    return duplicates.link_duplicates(inputs.load_standardised(spark, data_dir, as_of))


def duplicate_causes(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count duplicates per quarter by cause: redelivery, amendment or issuer name collision."""
    return duplicates.summarise_duplicate_causes(
        inputs.load_audited_without_duplicate_check(spark, data_dir, as_of)
    )


def consolidate_duplicates(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Merge each group of duplicates into one record with the latest known values."""
    return duplicates.consolidate_duplicates(
        inputs.load_standardised(spark, data_dir, as_of)
    )


def near_duplicate_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all name key pairs at edit distance 1 or 2, which exact matching misses."""
    return near_names.near_duplicate_names(inputs.load_with_name_keys(spark, data_dir))


def flag_outliers(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Flag offering amounts above the table's exact 99th percentile."""
    filings = inputs.load_standardised(spark, data_dir, as_of)
    return _outlier_flags(filings, outliers.exact_threshold(filings))


def approx_flag_outliers(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Flag offering amounts above a single-pass approximation of the 99th percentile."""
    filings = inputs.load_standardised(spark, data_dir, as_of)
    return _outlier_flags(filings, outliers.approximate_threshold(filings))


def peer_outlier_trimming(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the offerings removed by iterative three-sigma trimming within each fund type."""
    return outliers.trim_peer_outliers(inputs.load_standardised(spark, data_dir, as_of))


def cleaning_summary(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count input rows, dropped rows by reason, output rows, duplicates and outliers."""
    flagged = inputs.load_audited(spark, data_dir, as_of)
    return cleaning.cleaning_summary(inputs.raw(spark, data_dir), flagged, as_of)


def _outlier_flags(filings: DataFrame, threshold: float | None) -> DataFrame:
    amounts = filings.select(
        "ingest_seq",
        "total_offering_amount",
        lit(threshold).cast("double").alias("threshold"),
    )
    return outliers.flag_outliers(amounts, threshold)
