"""Pipeline stages downstream of ingestion: clean, audit, publish and export.

Duplicate and outlier detection need the whole table, so every stage fully overwrites its output.
"""

import datetime as dt
import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from raisebook.errors import RaisebookError
from raisebook.functions.text import NULL_TOKENS
from raisebook.jobs.concurrency import run_concurrently
from raisebook.operators import cleaning, serving
from raisebook.operators.audit import QualityAudit
from raisebook.operators.quality import RULE_NAMES, flag_filings
from raisebook.operators.reports import (
    COMPARED_YEARS,
    CapitalReports,
    bi_master_extract,
)
from raisebook.operators.rule_library import validate_rules
from raisebook.session import create_observation_session
from raisebook.sources import exports
from raisebook.sources.folders import require_disjoint_paths
from raisebook.sources.landing import require_columns
from raisebook.sources.serving_table import DatabaseTable, read_serving, write_serving
from raisebook.sources.stage_tables import read_cleaned, read_raw, write_stage

log = logging.getLogger(__name__)

EXTRACT_NAME = "bi_master_extract"
SCORECARD_FILE = "quality_scorecard.json"

# Maps each exported report to its filing count column.
EXPORTED_REPORTS = {
    "fundraising_by_quarter": "total_filings",
    "capital_by_asset_class": "fund_count",
    "exemption_breakdown": "filing_count",
    "fund_size_distribution": "fund_count",
    "investor_concentration": "fund_count",
    "yoy_by_asset_class": "fund_count",
}

SCORECARD_SCHEMA = (
    "total_records bigint, required_field_completeness_pct double, clean_record_rate_pct double,"
    " duplicate_free_rate_pct double, overall_quality_score double, quality_grade string"
)


def clean(
    spark: SparkSession,
    raw_path: str,
    clean_path: str,
    as_of: dt.date,
    *,
    date_format: str | None = None,
    null_tokens: Sequence[str] = NULL_TOKENS,
    input_format: str = "parquet",
    file_format: str = "parquet",
) -> DataFrame:
    """Overwrite the clean table, log input and output row counts, and return the written table."""
    require_disjoint_paths(spark, raw_path, clean_path)
    raw_df = read_raw(create_observation_session(spark), raw_path, input_format)
    if date_format:
        raw_df = cleaning.with_iso_dates(raw_df, date_format)
    threshold = cleaning.compute_outlier_threshold(raw_df, as_of, null_tokens)
    input_obs = Observation()
    output_obs = Observation()
    input_aggs = cleaning.input_count_aggs(as_of)
    observed_df = raw_df.observe(input_obs, *input_aggs)
    cleaned_df = cleaning.clean_with_threshold(
        observed_df, threshold, as_of, null_tokens
    )
    write_stage(
        cleaned_df.observe(output_obs, *cleaning.output_count_aggs()),
        clean_path,
        file_format,
    )
    # Spark discards the observed metrics of a stage that emits no rows, so recompute in that case.
    input_metrics = (
        input_obs.get
        if output_obs.get["rows_out"]
        else raw_df.agg(*input_aggs).first().asDict()
    )
    log.info("cleaned: %s", input_metrics | output_obs.get)
    return read_cleaned(spark, clean_path, file_format)


def audit(
    spark: SparkSession,
    clean_path: str,
    flagged_path: str,
    reports_dir: str,
    *,
    own_rules: Mapping[str, str] | None = None,
    input_format: str = "parquet",
    file_format: str = "parquet",
) -> DataFrame:
    """Overwrite the flagged table and the four audit outputs, and return the written table.

    `own_rules` maps custom rule names to SQL predicates, which are treated like the nine standard
    rules. An invalid rule raises a `RuleError` naming it before anything is written.
    """
    require_disjoint_paths(spark, clean_path, flagged_path, reports_dir)
    cleaned_df = read_cleaned(spark, clean_path, input_format)
    extra_rules = validate_rules(cleaned_df, own_rules or {})
    flagged_df = write_stage(
        flag_filings(cleaned_df, extra_rules), flagged_path, file_format
    )
    write_audit_outputs(
        QualityAudit.of(flagged_df, [*RULE_NAMES, *extra_rules]), reports_dir
    )
    return flagged_df


def write_audit_outputs(quality_audit: QualityAudit, reports_dir: str) -> None:
    """Write the three audit tables as `<name>.csv` and the scorecard as a single JSON object."""
    quality_audit = quality_audit.precomputed()
    outputs = {
        "quality_completeness.csv": (
            exports.write_report_csv,
            quality_audit.completeness(),
        ),
        "quality_issues.csv": (exports.write_report_csv, quality_audit.issues()),
        "quality_tier_distribution.csv": (
            exports.write_report_csv,
            quality_audit.tier_distribution(),
        ),
        SCORECARD_FILE: (exports.write_json_object, quality_audit.scorecard()),
    }
    _write_outputs(quality_audit.counts.sparkSession, outputs, reports_dir)


def read_scorecard(spark: SparkSession, reports_dir: str) -> DataFrame:
    return exports.read_json(spark, f"{reports_dir}/{SCORECARD_FILE}", SCORECARD_SCHEMA)


def publish(
    spark: SparkSession,
    flagged_path: str,
    serving_path: str,
    *,
    table_name: str | None = None,
    database: DatabaseTable | None = None,
    input_format: str = "parquet",
) -> DataFrame:
    """Overwrite the serving table, reconcile it with its source, and return the written table.

    If `database` is given, the database copy is also overwritten and reconciled.
    """
    require_disjoint_paths(spark, flagged_path, serving_path)
    flagged_df = read_cleaned(spark, flagged_path, input_format)
    conformed_df = serving.conform_to_serving_schema(
        require_columns(flagged_df, ["quality_tier"], flagged_path)
    )
    loaded_df = write_serving(conformed_df, serving_path, table_name)
    verify_load(loaded_df, conformed_df)
    if database:
        verify_load(database.replace(loaded_df), loaded_df)
    return loaded_df


def verify_load(loaded_df: DataFrame, source_df: DataFrame) -> None:
    """Raise unless the loaded table matches its source on row count, date range and tier counts."""
    summary_tasks = [serving.load_summary(df).collect for df in (loaded_df, source_df)]
    actual, expected = run_concurrently(loaded_df.sparkSession, summary_tasks)
    if actual != expected:
        raise RaisebookError(
            f"the loaded table holds {actual}, but its source holds {expected}"
        )
    log.info("loaded: %s", [tier.asDict() for tier in actual])


def export(
    spark: SparkSession,
    serving_path: str,
    reports_dir: str,
    years: tuple[int, int] = COMPARED_YEARS,
) -> DataFrame:
    """Write the six reports, the key findings and the dashboard extract as CSV.

    Returns a manifest with the row and filing counts of each report and the extract, computed from
    the written files.
    """
    require_disjoint_paths(spark, serving_path, reports_dir)
    report_dfs = write_reports(read_serving(spark, serving_path), reports_dir, years)

    def build_manifest_row(name: str, filing_count: Column) -> DataFrame:
        return report_dfs[name].agg(
            lit(name).alias("report"),
            count("*").alias("row_count"),
            coalesce(F.sum(filing_count), lit(0)).alias("filings_covered"),
        )

    manifest = [
        build_manifest_row(name, col(count_col))
        for name, count_col in EXPORTED_REPORTS.items()
    ]
    return reduce(
        DataFrame.unionByName, [*manifest, build_manifest_row(EXTRACT_NAME, lit(1))]
    )


def write_reports(
    serving_df: DataFrame, reports_dir: str, years: tuple[int, int]
) -> dict[str, DataFrame]:
    """Write each report as `<name>.csv` and the extract as a directory, then read them back."""
    spark = serving_df.sparkSession
    capital_reports = CapitalReports.of(serving_df).precomputed()
    reports = {
        name: getattr(capital_reports, name)(
            *(years if name == "yoy_by_asset_class" else ())
        )
        for name in (*EXPORTED_REPORTS, "key_findings")
    }
    outputs = {EXTRACT_NAME: (exports.write_csv, bi_master_extract(serving_df))} | {
        f"{name}.csv": (exports.write_report_csv, report_df)
        for name, report_df in reports.items()
    }
    _write_outputs(spark, outputs, reports_dir)
    return {
        name.removesuffix(".csv"): exports.read_csv(
            spark, f"{reports_dir}/{name}", df.schema
        )
        for name, (_, df) in outputs.items()
    }


def read_key_findings(spark: SparkSession, reports_dir: str) -> DataFrame:
    return exports.read_csv(spark, f"{reports_dir}/key_findings.csv")


def _write_outputs(
    spark: SparkSession,
    outputs: Mapping[str, tuple[Callable[[DataFrame, str], None], DataFrame]],
    folder: str,
) -> None:
    """Write `outputs`, a mapping of name to (writer, DataFrame), to `folder` concurrently."""
    write_tasks = [
        partial(writer, df, f"{folder}/{name}")
        for name, (writer, df) in outputs.items()
    ]
    run_concurrently(spark, write_tasks)
