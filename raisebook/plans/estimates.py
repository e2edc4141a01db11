"""Approximate aggregations and models. Evaluated models use the as-of year as the holdout set."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from raisebook.jobs.modelling import write_issuer_sketches, write_predictions
from raisebook.models import (
    forecast,
    fund_parameters,
    fund_type,
    name_matching,
    offering_size,
    segments,
)
from raisebook.operators import sketches
from raisebook.plans import inputs
from raisebook.plans.inputs import AS_OF
from raisebook.sources.landing import read_landed


def approx_offering_quantiles(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Approximate fund size percentiles per asset class, by quarter, by year and overall."""
    return sketches.offering_quantiles(inputs.load_standardised(spark, data_dir, as_of))


def approx_distinct_issuers(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Write quarterly issuer sketches and use them to estimate distinct issuers per period."""
    path = f"{inputs.output(spark, output_dir).root}/issuer_summaries"
    issuer_sketches = write_issuer_sketches(
        inputs.load_standardised(spark, data_dir, as_of), path
    )
    return sketches.estimate_issuers_by_period(issuer_sketches)


def approx_frequent_filers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: name keys that appear in at least 1 in 500 rows."""
    return sketches.find_frequent_name_keys(inputs.load_with_name_keys(spark, data_dir))


def predict_fund_type(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict fund types for unclassified filings and, for evaluation, the holdout year."""
    filings = inputs.load_standardised(spark, data_dir, as_of)
    predictions = fund_type.predict_fund_type(filings, as_of.year)
    return write_predictions(predictions, inputs.output(spark, output_dir).root)


def impute_offering_amount(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Impute missing or indefinite offering amounts and score the holdout year for evaluation."""
    filings = inputs.load_standardised(spark, data_dir, as_of)
    predictions = offering_size.impute_offering_amount(filings, as_of.year)
    return write_predictions(predictions, inputs.output(spark, output_dir).root)


def match_issuer_names(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict match probabilities for unlabelled name pairs and, for evaluation, holdout pairs."""
    reviews = read_landed(spark, data_dir, "name_reviews")
    predictions = name_matching.match_issuer_names(reviews, as_of.year)
    return write_predictions(predictions, inputs.output(spark, output_dir).root)


def segment_issuers(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Cluster issuers into six segments by activity, fund size, investor base and close rate."""
    return segments.segment_issuers(inputs.load_standardised(spark, data_dir, as_of))


def forecast_monthly_filings(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Forecast a year of monthly filing counts per asset class and return them with the actuals."""
    filings = inputs.load_standardised(spark, data_dir, as_of)
    return forecast.forecast_monthly_filings(filings, as_of.year)


def fit_fund_type_parameters(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Fit each fund type's log-normal size distribution and how investor count scales with size."""
    return fund_parameters.fit_fund_type_parameters(
        inputs.load_audited(spark, data_dir, as_of)
    )
