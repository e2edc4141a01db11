"""Plans for the data quality audit, its summaries and raw data profiling."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from raisebook.jobs import query_library, remediation, stages
from raisebook.operators import (
    audit,
    detection,
    profiling,
    rule_library,
    states,
    synthesis,
)
from raisebook.operators.audit import QualityAudit
from raisebook.operators.cleaning import clean
from raisebook.operators.quality import RULE_NAMES, flag_filings
from raisebook.operators.serving import conform_to_serving_schema
from raisebook.plans import inputs
from raisebook.plans.inputs import AS_OF
from raisebook.schemas import CLEANING_INPUTS
from raisebook.sources.landing import landed_path, read_landed
from raisebook.sources.stage_tables import write_stage
from raisebook.workspace import staged


def audit_filings(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the flagged table and the four audit outputs; return each filing's flags and tier."""
    layout = inputs.output(spark, output_dir)
    write_stage(inputs.cleaned(spark, data_dir, as_of), layout.clean)
    flagged = stages.audit(spark, layout.clean, layout.flagged, layout.reports)
    return flagged.select("ingest_seq", *RULE_NAMES, "has_any_issue", "quality_tier")


def run_rule_library(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Audit with the saved rules and the nine built-in ones; count violations by rule and tier."""
    layout = inputs.output(spark, output_dir)
    rules = query_library.load_rules()
    write_stage(inputs.cleaned(spark, data_dir, as_of), layout.clean)
    flagged = stages.audit(
        spark, layout.clean, layout.flagged, layout.reports, own_rules=rules
    )
    return rule_library.summarise_rules(flagged, list(rules))


def remediate_filings(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Repair amounts, dates and missing values in a copy; return each filing's old and new tier."""
    layout = inputs.output(spark, output_dir)
    return remediation.remediate(
        spark, landed_path(data_dir, "raw_filings"), layout.root, as_of
    )


def defect_detection_rates(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Measure how often the standard cleaning and audit detect each type of injected defect."""
    raw = inputs.raw(spark, data_dir).select(*CLEANING_INPUTS)
    labelled = staged(synthesis.inject_defects(raw), "planted-defects")
    unlabelled = labelled.select(*raw.columns)
    before, after = (flag_filings(clean(df, as_of)) for df in (raw, unlabelled))
    return detection.compute_detection_rates(labelled, before, after)


def quality_completeness(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report the completeness of sixteen required and optional fields after cleaning."""
    return QualityAudit.of(
        flag_filings(inputs.load_standardised(spark, data_dir, as_of))
    ).completeness()


def quality_issues(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report the violation frequency and severity of each of the nine rules."""
    return QualityAudit.of(inputs.load_audited(spark, data_dir, as_of)).issues()


def quality_tier_distribution(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report the distribution of filings across the four quality tiers."""
    return QualityAudit.of(
        inputs.load_audited(spark, data_dir, as_of)
    ).tier_distribution()


def quality_scorecard(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Combine completeness, Clean-tier rate and duplicate rate into a weighted score and grade."""
    return QualityAudit.of(inputs.load_audited(spark, data_dir, as_of)).scorecard()


def quality_hotspots(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report each rule's violation rate by quarter, asset class, exemption, form and state."""
    return audit.find_quality_hotspots(inputs.load_audited(spark, data_dir, as_of))


def audit_review_sample(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Draw a deterministic weighted sample of flagged filings per rule and year for manual review."""
    return audit.sample_for_review(inputs.load_audited(spark, data_dir, as_of))


def validate_states(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Validate state of incorporation codes and report filings and Clean-tier capital per state."""
    state_codes = read_landed(spark, data_dir, "state_codes")
    return states.validate_states(
        conform_to_serving_schema(inputs.load_audited(spark, data_dir, as_of)),
        state_codes,
    )


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows per fund type and per filing year."""
    return profiling.summarise_delivery(inputs.raw(spark, data_dir))


def raw_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the missing, distinct, longest and most frequent values of each raw string column."""
    return profiling.profile_fields(inputs.raw(spark, data_dir))
