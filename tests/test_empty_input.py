"""Test that empty input is valid: counts are 0, rates are null, and row-level results are empty."""

import pytest

from raisebook.plans import catalog
from raisebook.schemas import LANDED_TABLES
from tests.support import write_landing_tables

# Plans that return rows even for empty input, mapped to (row count, trailing values of each row).
EXPECTED_FIXED_ROWS = {
    "cleaning_summary": (1, (0,) * 6),
    "quality_scorecard": (1, (0, None, None, None, None, None)),
    "csv_files_to_scorecard": (1, (0, None, None, None, None, None)),
    "quality_completeness": (16, (None,)),
    "quality_issues": (9, (0, None, None)),
    "run_rule_library": (13, (0, None, None, 0, 0, 0)),
    "defect_detection_rates": (4, (0, 0, 0, 0, None)),
    "field_completeness_check": (4, (0, 0, None)),
    "raw_field_profile": (14, (0, 0, 0, 0, 0, None, None, None)),
}

# Plans that inspect intermediate results and could fail when those are empty.
EMPTY_RESULT_PLANS = (
    *(
        "inject_defects",
        "approx_flag_outliers",
        "approx_frequent_filers",
        "near_duplicate_names",
    ),
    *(
        "peer_outlier_trimming",
        "resolve_issuer_entities",
        "cofiler_influence",
        "dashboard_cube",
    ),
    *(
        "predict_fund_type",
        "impute_offering_amount",
        "match_issuer_names",
        "segment_issuers",
    ),
    *("incremental_monthly_totals", "stream_duplicate_groups", "stream_match_updates"),
    *("remediate_filings", "release_reports"),
)


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_landing_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(LANDED_TABLES, ())
    )


@pytest.mark.parametrize("name", EXPECTED_FIXED_ROWS)
def test_summary_plans_return_fixed_rows(spark, empty_dir, name):
    row_count, trailing_values = EXPECTED_FIXED_ROWS[name]
    rows = catalog.discover_plans()[name](spark, empty_dir).collect()
    assert [row[-len(trailing_values) :] for row in rows] == [
        trailing_values
    ] * row_count


@pytest.mark.parametrize("name", EMPTY_RESULT_PLANS)
def test_other_plans_return_no_rows(spark, empty_dir, name):
    assert catalog.discover_plans()[name](spark, empty_dir).collect() == []
