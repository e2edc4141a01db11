"""Test that synthetic data follows the specified distributions regardless of partitioning."""

import math
from statistics import NormalDist

import numpy as np
import pytest

from raisebook.operators import synthesis
from raisebook.plans import acquisition, inputs
from tests.support import collect_by_key, collect_sorted_rows, run_reference_sql

NUM_ROWS = 40_000
TOLERANCE = 2.5 / math.sqrt(NUM_ROWS)


def assert_proportions(values, expected):
    assert values.value_counts(normalize=True).to_dict() == pytest.approx(
        expected, abs=TOLERANCE
    )


def assert_log_normal(values, mu, sigma, thresholds):
    for threshold in thresholds:
        expected = NormalDist(mu, sigma).cdf(math.log(threshold))
        assert (values < threshold).mean() == pytest.approx(
            expected, abs=2.5 / math.sqrt(len(values))
        )


def test_backfilled_fields_match_expected_distributions(spark):
    pdf = (
        synthesis.backfill_fund_fields(spark.range(NUM_ROWS), "id")
        .toArrow()
        .to_pandas()
    )
    offering = pdf.total_offering_amount
    sold = pdf.amount_sold
    assert_proportions(pdf.fund_type, synthesis.BACKFILL_TYPE_SHARES)
    assert_proportions(pdf.is_pooled_investment_fund, {True: 0.72, False: 0.28})
    assert_log_normal(offering, 15.5, 2.2, [2e5, 5e6, 1e8, 4e9])
    assert_log_normal(pdf.num_investors, 2.8, 1.2, [2, 16, 100])
    assert (offering.min(), offering.max(), pdf.num_investors.min()) == (1e5, 5e9, 1)
    assert np.quantile(sold / offering, [0, 0.5, 1]) == pytest.approx(
        [0.05, 0.525, 1], abs=0.01
    )
    assert (sold == sold.round(2)).all()
    correlations = np.corrcoef(
        [np.log(offering), sold / offering, np.log(pdf.num_investors), pdf.id]
    )
    assert np.abs(correlations - np.eye(4)).max() < 2 * TOLERANCE


def test_every_hit_with_issuer_name_is_backfilled(spark, awkward_dir):
    named_hits = (
        run_reference_sql("flatten_hits", awkward_dir)
        .filter("issuer_name IS NOT NULL")
        .fetchall()
    )
    rows = acquisition.backfill_fund_fields(spark, awkward_dir).collect()
    assert sorted(row.hit_seq for row in rows if None not in row) == sorted(
        r[0] for r in named_hits
    )


def test_generated_filings_match_market_distributions(spark):
    pdf = (
        synthesis.generate_filings(spark.range(NUM_ROWS).toDF("ingest_seq"))
        .toArrow()
        .to_pandas()
    )
    assert pdf.accession_number.is_unique
    assert_proportions(pdf.federal_exemption, synthesis.EXEMPTION_SHARES)
    assert_proportions(pdf.state_of_incorporation, synthesis.STATE_SHARES)
    assert_proportions(pdf.filing_year, synthesis.YEAR_SHARES)
    assert_proportions(
        pdf.filing_month.str[5:].map(int), dict(enumerate(synthesis.MONTH_SHARES, 1))
    )
    pct_raised = pdf.pct_capital_raised
    assert (pct_raised.mean(), pct_raised.var()) == pytest.approx(
        (2.5 / 4, 2.5 * 1.5 / 80), rel=0.02
    )
    for fund_type, profile in synthesis.FUND_PROFILES.items():
        amounts = pdf.total_offering_amount[pdf.fund_type == fund_type]
        assert len(amounts) / NUM_ROWS == pytest.approx(profile.weight, abs=TOLERANCE)
        assert_log_normal(amounts, profile.mu, profile.sigma, [1e6, 3e7, 1e9])


def test_synthetic_dataset_has_one_row_per_raw_filing(spark, awkward, awkward_dir):
    pdf = acquisition.generate_filings(spark, awkward_dir).toArrow().to_pandas()
    assert sorted(pdf.ingest_seq) == sorted(
        row["ingest_seq"] for row in awkward["raw_filings"]
    )
    assert (pdf.num_investors == 0).sum() == len(pdf) * 2 // 100
    assert {
        column: null_count
        for column, null_count in pdf.isna().sum().items()
        if null_count
    } == {
        "total_offering_amount": len(pdf) * 5 // 100,
        "federal_exemption": len(pdf) * 2 // 100,
    }


@pytest.mark.usefixtures("as_if_large")
def test_injected_defects_are_flagged_and_deterministic_with_exact_counts(
    spark, awkward, awkward_dir
):
    raw_by_seq = {row["ingest_seq"]: row for row in awkward["raw_filings"]}
    corrupted_df = acquisition.inject_defects(spark, awkward_dir)
    rows = corrupted_df.collect()
    for row in rows:
        original = raw_by_seq[row.ingest_seq]
        assert row[1:5] == (
            raw_by_seq.get(row.donor_seq, original)["issuer_name"],
            None if row.lost_offering else original["total_offering_amount"],
            "0" if row.zeroed_investors else original["num_investors"],
            None if row.lost_exemption else original["federal_exemption"],
        )
    defect_flags = np.array([(*row[5:8], row.donor_seq is not None) for row in rows])
    assert sorted(row.ingest_seq for row in rows) == sorted(raw_by_seq)
    assert defect_flags.sum(axis=0).tolist() == [
        len(raw_by_seq) * pct // 100 for pct in (5, 2, 2, 3)
    ]

    repartitioned_df = synthesis.inject_defects(
        inputs.raw(spark, awkward_dir).repartition(5, "cik")
    )
    assert collect_sorted_rows(
        repartitioned_df, *corrupted_df.columns
    ) == collect_sorted_rows(corrupted_df)


def test_defects_and_donors_are_uniformly_distributed(spark, sample_dir):
    donor_by_seq = collect_by_key(
        acquisition.inject_defects(spark, sample_dir), "ingest_seq", "donor_seq"
    )
    median_seq = np.median(list(donor_by_seq))
    pairs = np.array([pair for pair in donor_by_seq.items() if pair[1] is not None])
    assert (pairs < median_seq).mean(axis=0) == pytest.approx(
        0.5, abs=2 / math.sqrt(len(pairs))
    )
