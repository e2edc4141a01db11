"""Plans that apply refetched filings by upsert, incremental aggregation or full refresh."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from raisebook.jobs import incremental
from raisebook.operators.corrections import count_tier_transitions
from raisebook.plans import inputs
from raisebook.plans.inputs import AS_OF
from raisebook.sources.landing import read_landed

_FEEDS = ("raw_filings", "filing_updates")


def upsert_filings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the raw filings into a keyed table, upsert the updates, and read it back."""
    output_root = inputs.output(spark, output_dir).root
    for feed in _FEEDS:
        incremental.merge_filings(read_landed(spark, data_dir, feed), output_root)
    return incremental.current_filings(spark, output_root).read()


def incremental_monthly_totals(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Write monthly totals per asset class from the raw load, then apply updates incrementally."""
    output_root = inputs.output(spark, output_dir).root
    for feed in _FEEDS:
        incremental.merge_filings(read_landed(spark, data_dir, feed), output_root)
        incremental.update_monthly_totals(spark, output_root, as_of)
    return incremental.get_monthly_totals_table(spark, output_root).read()


def refresh_tier_changes(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count the quality tier transitions that a full refresh with the updates would cause."""
    raw, updates = (read_landed(spark, data_dir, feed) for feed in _FEEDS)
    return count_tier_transitions(raw, updates, as_of)
