"""Test cleaning and the quality audit on twelve synthetic filings with hand-calculated results."""

import datetime as dt

import pytest
from pyspark.sql.functions import col

from raisebook.operators.audit import REQUIRED_FIELDS, QualityAudit
from raisebook.operators.cleaning import clean, compute_outlier_threshold, standardise
from raisebook.operators.quality import (
    RULE_NAMES,
    filter_clean_tier,
    get_clean_filings,
    flag_filings,
    audit_filings,
)
from raisebook.operators.reports import CapitalReports
from raisebook.operators.serving import conform_to_serving_schema
from raisebook.plans.quality import quality_completeness
from tests.support import (
    collect_by_key,
    filing,
    create_dataframe,
    collect_sorted_rows,
    table,
)

AS_OF = dt.date(2024, 12, 31)
FIELDS = (
    *("issuer_name", "filing_date", "fund_type", "federal_exemption"),
    *("total_offering_amount", "amount_sold", "num_investors"),
)
FILINGS = [
    (
        "Zov Capital LLC",
        "2024-01-15",
        "Venture Capital",
        "506(b)",
        "1000000",
        "500000",
        "10",
    ),
    (
        "zov partners lp",
        "2024-01-02",
        "Venture Capital",
        "506(b)",
        "999999.99",
        "2000000",
        "11",
    ),
    ("Zov, L.P.", "2024-03-31", "Hedge Fund", "506(b)", "32000000", "1000000", "50.9"),
    (
        "Zov Capital LLC",
        "2024-04-01",
        "Private Debt",
        "506(b)",
        "1e9",
        "250000000",
        "501",
    ),
    (
        "Birch Fund",
        "2024-05-01",
        "Infrastructure",
        "506(c)",
        "Indefinite",
        "100",
        "200",
    ),
    ("Cedar Co.", "2024-05-02", "Real Estate Fund", "506(c)", "0", "100", "0"),
    ("Dune", "2024-06-01", "Crypto Fund", "Rule 504", "50000000", None, "-3"),
    (None, "2024-07-01", "Other", None, "10000000", "0", "500"),
    (None, "2024-07-02", "Hedge Fund", None, "250000000", "0", "51"),
    ("Elm Group", "2024-12-31", "Private Equity", "506(b)", "5e9", "5e9", "100000"),
    ("Fir", "not-a-date", "Hedge Fund", "506(b)", "1", "1", "1"),
    ("Gum", "2025-01-01", "Hedge Fund", "506(b)", "9e9", "1", "1"),
]


@pytest.fixture(scope="module")
def raw(spark):
    rows = [
        filing(seq, **dict(zip(FIELDS, row)))
        for seq, row in enumerate(FILINGS, start=1)
    ]
    return table(spark, "raw_filings", reversed(rows))


@pytest.fixture(scope="module")
def flagged(raw):
    return flag_filings(clean(raw, AS_OF))


def test_amount_sold_is_capped_and_pct_raised_rounds_half_to_even(flagged):
    actual = collect_by_key(flagged, "ingest_seq", "amount_sold", "pct_capital_raised")
    assert sorted(actual) == list(range(1, 11))
    assert [actual[seq] for seq in (2, 3, 5, 6, 7)] == [
        *((999999.99, 1.0), (1e6, 0.0312)),
        *((100.0, None), (0.0, None), (None, None)),
    ]


def test_assigns_rule_flags_and_quality_tiers(flagged):
    actual = {
        row.ingest_seq: (
            row.quality_tier.split()[0],
            *[rule for rule in RULE_NAMES if row[rule]],
        )
        for row in flagged.filter("has_any_issue").collect()
    }
    assert actual == {
        2: ("Minor", "duplicate_filing"),
        5: (
            "Critical",
            "missing_offering_amount",
            "zero_offering_amount",
            "amount_exceeds_offering",
        ),
        6: ("Multiple", "zero_offering_amount", "zero_investors"),
        8: (
            "Critical",
            "missing_issuer_name",
            "missing_exemption_type",
            "unclassified_fund_type",
        ),
        9: (
            "Critical",
            "missing_issuer_name",
            "duplicate_filing",
            "missing_exemption_type",
        ),
        10: ("Minor", "outlier_offering_amount"),
    }


def test_quarterly_report_and_scorecard(flagged):
    assert collect_sorted_rows(
        CapitalReports.of(conform_to_serving_schema(flagged)).fundraising_by_quarter()
    ) == [
        ("2024Q1", 2, 0.03, 16.5, 0.0, 4.55),
        ("2024Q2", 2, 1.05, 525.0, 0.25, 23.81),
    ]
    assert collect_sorted_rows(QualityAudit.of(flagged).scorecard()) == [
        (10, 92.5, 40.0, 80.0, 72.25, "C")
    ]


def test_optimised_paths_match_full_pipeline(raw, flagged):
    filings = standardise(raw, AS_OF)
    threshold = compute_outlier_threshold(raw, AS_OF)
    assert collect_sorted_rows(
        audit_filings(filings, threshold), *flagged.columns
    ) == collect_sorted_rows(flagged)
    assert collect_sorted_rows(
        get_clean_filings(filings, threshold), *flagged.columns
    ) == collect_sorted_rows(filter_clean_tier(flagged))


def test_custom_rule_affects_quality_tier(raw):
    custom_rules = {"barely_sold": col("pct_capital_raised") < 0.05}
    flagged = flag_filings(standardise(raw, AS_OF), custom_rules)
    actual = collect_by_key(flagged, "ingest_seq", "barely_sold", "quality_tier")
    assert [actual[seq] for seq in (2, 3, 7)] == [
        (False, "Clean"),
        (True, "Minor Issues"),
        (False, "Clean"),
    ]


def test_completeness_reports_missing_column(flagged):
    completeness = QualityAudit.of(flagged.drop("cik")).completeness()
    actual = collect_by_key(
        completeness, "field", "populated", "missing", "completeness_pct", "status"
    )
    assert actual["cik"] == (0, 10, 0.0, "FIELD MISSING")
    assert actual["period_of_report"] == (0, 10, 0.0, "OK")


def test_audits_input_with_missing_optional_column(spark, raw, tmp_path):
    raw.drop("period_of_report").write.parquet(f"{tmp_path}/raw_filings.parquet")
    statuses = collect_by_key(
        quality_completeness(spark, str(tmp_path)), "field", "status"
    )
    assert statuses["period_of_report"] == "FIELD MISSING"


def test_scorecard_treats_missing_column_as_unpopulated(flagged):
    scorecard = QualityAudit.of(flagged.drop("asset_class_group")).scorecard()
    assert collect_sorted_rows(scorecard) == [(10, 80.0, 40.0, 80.0, 66.0, "C")]


def run_audit_with_counts(spark, **counts):
    """Build an audit of 100,000 complete, Clean-tier filings, with `counts` as overrides."""
    defaults = dict.fromkeys(("records", *REQUIRED_FIELDS), 100_000) | dict.fromkeys(
        RULE_NAMES, 0
    )
    schema = ", ".join(["quality_tier string", *[f"{name} long" for name in defaults]])
    return QualityAudit(
        create_dataframe(spark, [("Clean", *(defaults | counts).values())], schema),
        RULE_NAMES,
    )


def test_status_and_severity_use_rounded_percentage(spark):
    field_counts = dict(zip(REQUIRED_FIELDS, (79_994, 79_995, 94_994, 94_995)))
    rule_counts = dict(zip(RULE_NAMES, (3_004, 3_005, 10_004, 10_005)))
    audit = run_audit_with_counts(spark, **field_counts, **rule_counts)
    statuses = collect_by_key(audit.completeness(), "field", "status")
    severities = collect_by_key(audit.issues(), "issue_type", "severity")
    assert [statuses[field] for field in field_counts] == [
        "CRITICAL",
        "WARNING",
        "WARNING",
        "OK",
    ]
    assert [severities[rule] for rule in rule_counts] == [
        "LOW",
        "MEDIUM",
        "MEDIUM",
        "HIGH",
    ]


@pytest.mark.parametrize(
    ("populated", "score", "grade"),
    [
        *((79_990, 90.0, "A"), (79_980, 89.99, "B"), (50_000, 75.0, "B")),
        *((49_980, 74.99, "C"), (20_000, 60.0, "C"), (19_980, 59.99, "D")),
    ],
)
def test_grade_boundaries(spark, populated, score, grade):
    scorecard = run_audit_with_counts(
        spark, **dict.fromkeys(REQUIRED_FIELDS, populated)
    ).scorecard()
    assert collect_sorted_rows(scorecard, "overall_quality_score", "quality_grade") == [
        (score, grade)
    ]
