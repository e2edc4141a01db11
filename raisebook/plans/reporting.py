"""Fundraising market reports, computed from the landed filings without writing a table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from raisebook.operators import market, reports, serving
from raisebook.operators.reports import COMPARED_YEARS, CapitalReports
from raisebook.plans import inputs
from raisebook.plans.inputs import AS_OF


def fundraising_by_quarter(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report Clean-tier filings, capital sought and closed, average size and close rate by quarter."""
    return CapitalReports.of(
        inputs.load_clean_metrics(spark, data_dir, as_of)
    ).fundraising_by_quarter()


def capital_by_asset_class(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report capital sought and market share per asset class and fund type."""
    return CapitalReports.of(
        inputs.load_clean_serving(spark, data_dir, as_of)
    ).capital_by_asset_class()


def exemption_breakdown(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report filing count, capital and share of filings per federal exemption."""
    return CapitalReports.of(
        inputs.load_clean_metrics(spark, data_dir, as_of)
    ).exemption_breakdown()


def fund_size_distribution(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report the distribution of funds and capital across size buckets."""
    return CapitalReports.of(
        inputs.load_clean_metrics(spark, data_dir, as_of)
    ).fund_size_distribution()


def investor_concentration(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report capital by investor count bucket."""
    return CapitalReports.of(
        inputs.load_clean_metrics(spark, data_dir, as_of)
    ).investor_concentration()


def yoy_by_asset_class(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    years: tuple[int, int] = COMPARED_YEARS,
) -> DataFrame:
    """Report fund count, capital and average size per asset class and year (default 2022-2024)."""
    capital_reports = CapitalReports.of(
        inputs.load_clean_metrics(spark, data_dir, as_of)
    )
    return capital_reports.yoy_by_asset_class(*years)


def vintage_cohorts(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report target capital, closed capital and close rate per vintage year and fund type."""
    return CapitalReports.of(
        inputs.load_clean_serving(spark, data_dir, as_of)
    ).vintage_cohorts()


def key_findings(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Report the peak quarter, top asset class, top exemption and highest-capital size bucket."""
    return (
        CapitalReports.of(inputs.load_clean_serving(spark, data_dir, as_of))
        .precomputed()
        .key_findings()
    )


def close_rate_by_asset_class(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report the average, min and max share of target raised per asset class and fund type."""
    return reports.close_rate_by_asset_class(
        inputs.load_clean_serving(spark, data_dir, as_of)
    )


def top_fundraises(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the 25 largest Clean-tier offerings."""
    return reports.top_fundraises(inputs.load_clean_serving(spark, data_dir, as_of))


def duplicate_filing_groups(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, ignore_case: bool = False
) -> DataFrame:
    """Return the top 20 (issuer, quarter, exemption) groups by filing count."""
    filings = inputs.load_serving_values(spark, data_dir, as_of)
    return reports.duplicate_filing_groups(filings, ignore_case=ignore_case)


def field_completeness_check(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report missing-value counts and completeness for four key serving columns."""
    return serving.field_completeness_check(
        inputs.load_serving_values(spark, data_dir, as_of)
    )


def bi_master_extract(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the dashboard extract: 18 columns for every published filing, newest first."""
    return reports.bi_master_extract(inputs.serving(spark, data_dir, as_of))


def dashboard_cube(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Aggregate totals for every combination of quarter, asset class, exemption and size filters."""
    return market.dashboard_cube(inputs.load_clean_serving(spark, data_dir, as_of))


def quarterly_growth(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report QoQ and YoY capital growth per asset class, with a trailing four-quarter total."""
    return market.quarterly_growth(inputs.load_clean_metrics(spark, data_dir, as_of))


def capital_pareto_curve(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report the largest offerings' share of capital and the Gini coefficient per asset class."""
    return market.capital_pareto_curve(
        inputs.load_clean_metrics(spark, data_dir, as_of)
    )


def issuer_league_table(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the top 10 issuers by capital sought per year and asset class."""
    return market.rank_top_issuers(inputs.load_clean_serving(spark, data_dir, as_of))


def vintage_quartiles(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Rank each Clean-tier filing's close rate within its vintage year and fund type."""
    return market.vintage_quartiles(inputs.load_clean_serving(spark, data_dir, as_of))
