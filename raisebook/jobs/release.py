"""Release reports to a dashboard directory, with a change log of every changed metric.

The current files have fixed names. `history/release=N` holds a snapshot of each release's six
reports, and `changes/release=N` holds the diff against the previous release. The diff is written
last and its completion commits the release, so an interrupted release can simply be rerun.
"""

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from raisebook.jobs.stages import write_audit_outputs, write_reports
from raisebook.operators.audit import OPTIONAL_FIELDS, REQUIRED_FIELDS, QualityAudit
from raisebook.operators.cleaning import clean
from raisebook.operators.quality import RULE_NAMES, flag_filings
from raisebook.operators.reports import COMPARED_YEARS, EXTRACT_COLUMNS
from raisebook.operators.restatements import diff_report_measures
from raisebook.operators.serving import conform_to_serving_schema
from raisebook.sources import folders
from raisebook.sources.exports import read_csv
from raisebook.sources.stage_tables import read_raw, write_stage
from raisebook.workspace import staged

# Key columns of each report that is diffed between releases.
REPORT_KEYS = {
    "fundraising_by_quarter": ["filing_quarter"],
    "capital_by_asset_class": ["asset_class_group", "fund_type"],
    "exemption_breakdown": ["federal_exemption"],
    "fund_size_distribution": ["fund_size_bucket"],
    "investor_concentration": ["investor_bucket"],
    "yoy_by_asset_class": ["filing_year", "asset_class_group"],
}

# Columns read by the audit, the reports and the extract. The rest are pruned before staging.
_READ_COLUMNS = {
    "ingest_seq",
    *EXTRACT_COLUMNS,
    *REQUIRED_FIELDS,
    *OPTIONAL_FIELDS,
    *RULE_NAMES,
}


def release(
    spark: SparkSession,
    raw_path: str,
    folder: str,
    as_of: dt.date,
    years: tuple[int, int] = COMPARED_YEARS,
) -> DataFrame:
    """Clean and audit all filings from scratch, overwrite the files in `folder`, return the diff.

    In the first release to a directory, every metric is reported as added.
    """
    folders.require_disjoint_paths(spark, raw_path, folder)
    completed_releases = folders.list_completed_subfolders(spark, f"{folder}/changes")
    last_release = max(
        (int(name.removeprefix("release=")) for name in completed_releases), default=0
    )

    flagged_df = flag_filings(
        clean(read_raw(spark, raw_path), as_of, keep_name_key=False)
    )
    required_columns = [name for name in flagged_df.columns if name in _READ_COLUMNS]
    flagged_df = staged(
        flagged_df.select(*required_columns), "release", compression="zstd"
    )
    write_audit_outputs(QualityAudit.of(flagged_df), folder)
    report_dfs = write_reports(conform_to_serving_schema(flagged_df), folder, years)

    diff_dfs = []
    for name, keys in REPORT_KEYS.items():
        previous_path, snapshot_path = (
            f"{folder}/history/release={n}/{name}.csv"
            for n in (last_release, last_release + 1)
        )
        folders.copy_file(spark, f"{folder}/{name}.csv", snapshot_path)
        current_df = report_dfs[name]
        previous_df = (
            read_csv(spark, previous_path, current_df.schema)
            if last_release
            else current_df.limit(0)
        )
        diff_df = diff_report_measures(previous_df, current_df, keys)
        diff_dfs.append(diff_df.select(lit(name).alias("report"), "*"))
    return write_stage(
        reduce(DataFrame.union, diff_dfs),
        f"{folder}/changes/release={last_release + 1}",
    )
