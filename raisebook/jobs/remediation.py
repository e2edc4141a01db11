"""Remediation job: write a repaired copy of a raw table and audit both versions."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from raisebook.functions.text import NULL_TOKENS
from raisebook.operators.audit import QualityAudit
from raisebook.operators.cleaning import clean, replace_null_tokens
from raisebook.operators.corrections import ABSENT
from raisebook.operators.quality import flag_filings
from raisebook.operators.remediation import REPAIRED_FIELDS, find_repairs, apply_repairs
from raisebook.schemas import CLEANING_INPUTS
from raisebook.sources.exports import write_json_object
from raisebook.sources.folders import require_disjoint_paths
from raisebook.sources.landing import require_columns
from raisebook.sources.stage_tables import read_raw, write_stage
from raisebook.workspace import staged


def remediate(
    spark: SparkSession,
    raw_path: str,
    output_dir: str,
    as_of: dt.date,
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Write the `repaired` and `change_log` tables and the before and after quality scorecards.

    Returns each filing's repairable fields, its `repairs` count and its quality tier before and
    after repair. The tier is `Absent` if cleaning drops the filing.
    """
    require_disjoint_paths(spark, raw_path, output_dir)
    raw_df = require_columns(read_raw(spark, raw_path), ["cik"], raw_path)
    raw_df = replace_null_tokens(raw_df, tokens=null_tokens)
    change_log_df = write_stage(find_repairs(raw_df), f"{output_dir}/change_log")
    repaired_df = write_stage(
        apply_repairs(raw_df, change_log_df), f"{output_dir}/repaired"
    )

    result_df = repaired_df.select("ingest_seq", *REPAIRED_FIELDS, "repairs")
    for phase, filings_df in {"before": raw_df, "after": repaired_df}.items():
        cleaned_df = clean(filings_df.select(*CLEANING_INPUTS), as_of, null_tokens)
        flagged_df = staged(flag_filings(cleaned_df), f"audit-{phase}")
        scorecard_df = QualityAudit.of(flagged_df).scorecard()
        write_json_object(scorecard_df, f"{output_dir}/quality_scorecard_{phase}.json")
        tiers_df = flagged_df.selectExpr("ingest_seq", f"quality_tier AS tier_{phase}")
        result_df = result_df.join(tiers_df, "ingest_seq", "left").fillna(
            ABSENT, f"tier_{phase}"
        )
    return result_df
