"""Plans that publish the serving table, export reports and run the pipeline end to end."""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from raisebook.jobs import chain, query_library, release, stages
from raisebook.operators.serving import load_summary
from raisebook.plans import inputs
from raisebook.plans.inputs import AS_OF
from raisebook.schemas import SERVING_TABLE
from raisebook.sources.exports import read_csv
from raisebook.sources.landing import landed_path
from raisebook.sources.serving_table import write_serving
from raisebook.sources.stage_tables import read_cleaned, write_stage


def publish_serving_table(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output_dir: str | None = None,
    table_name: str | None = None,
) -> DataFrame:
    """Publish and verify the typed serving table, and read it back.

    `table_name` defaults to a unique name so that a test run never overwrites the live table.
    """
    layout = inputs.output(spark, output_dir)
    table_name = table_name or f"{SERVING_TABLE}_{uuid.uuid4().hex[:12]}"
    write_stage(inputs.flagged(spark, data_dir, as_of), layout.flagged)
    return stages.publish(spark, layout.flagged, layout.serving, table_name=table_name)


def verify_load(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the serving table, then summarise the stored data: row count, date range and tiers."""
    layout = inputs.output(spark, output_dir)
    return load_summary(
        write_serving(inputs.serving(spark, data_dir, as_of), layout.serving)
    )


def export_reports(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Export six reports and the dashboard extract as CSV; return a summary of each file."""
    layout = inputs.output(spark, output_dir)
    write_serving(inputs.serving(spark, data_dir, as_of), layout.serving)
    return stages.export(spark, layout.serving, layout.reports)


def release_reports(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output_dir: str | None = None,
    years: tuple[int, int] = (2021, 2025),
) -> DataFrame:
    """Release the reports for the prior year end, then for `as_of`; return the changed values."""
    raw_path = landed_path(data_dir, "raw_filings")
    output_root = inputs.output(spark, output_dir).root
    release.release(spark, raw_path, output_root, date(as_of.year - 1, 12, 31), years)
    return release.release(spark, raw_path, output_root, as_of, years)


def run_query_library(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the twelve saved SQL reports on the serving table; return the size of each result."""
    layout = inputs.output(spark, output_dir)
    write_serving(inputs.serving(spark, data_dir, as_of), layout.serving)
    return query_library.run_statements(spark, layout.serving, layout.reports)


def run_all_stages(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Run every stage from search pages to reports; return a summary of the outputs by quarter."""
    layout = inputs.output(spark, output_dir)
    chain.run_from_pages(spark, landed_path(data_dir, "search_pages"), layout, as_of)
    audit_counts = (
        read_cleaned(spark, layout.flagged)
        .groupBy("filing_quarter")
        .agg(
            count("*").alias("filings"),
            count_if("duplicate_filing").alias("duplicates"),
            count_if("missing_issuer_name").alias("missing_names"),
            count_if("missing_exemption_type").alias("missing_exemptions"),
        )
    )
    exported = read_csv(spark, f"{layout.reports}/fundraising_by_quarter.csv").select(
        "filing_quarter",
        col("total_filings").cast("long").alias("clean_count"),
        col("capital_raised_bn").cast("double"),
    )
    summary = audit_counts.join(exported, "filing_quarter", "left").fillna(
        0, "clean_count"
    )
    return summary.orderBy("filing_quarter")


def csv_files_to_scorecard(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Run every stage on the delivered CSV files; return the scorecard written by the audit."""
    layout = inputs.output(spark, output_dir)
    chain.run_from_files(spark, landed_path(data_dir, "filing_files"), layout, as_of)
    return stages.read_scorecard(spark, layout.reports)
