"""Test approximate aggregates and samples against exact results."""

import math
from collections import Counter

import pytest

from raisebook.operators import sketches
from raisebook.operators.audit import sample_for_review
from raisebook.operators.quality import RULE_NAMES
from raisebook.plans import cleaning, estimates, inputs, quality
from tests.support import AS_OF, collect_by_key, collect_sorted_rows, run_reference_sql


@pytest.fixture(scope="module", params=["awkward", "large"])
def data_dir(request, awkward_dir, data_root):
    """Provide the edge-case dataset, or one large enough that sketch results are approximate."""
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def filings(data_dir):
    return run_reference_sql("clean_filings", data_dir).df()


def group_by_class_and_period(df, asset_classes):
    """Yield groups by asset class and period at quarterly, yearly and all-time granularity."""
    quarters = df.filing_quarter
    for periods in (quarters, quarters.str[:4], quarters.map(lambda _: "All")):
        yield from df.groupby([asset_classes, periods])


def assert_rank_within(values, estimate, quantile, rank_error):
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (quantile + rank_error) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - rank_error) * len(values) - 1


def test_approximate_outlier_threshold(spark, data_dir, filings):
    actual = cleaning.approx_flag_outliers(spark, data_dir).toArrow().to_pandas()
    (threshold,) = actual.threshold.unique()
    assert len(actual) == len(filings)
    assert (
        actual.is_outlier_offering == (actual.total_offering_amount > threshold)
    ).all()
    assert_rank_within(filings.total_offering_amount.dropna(), threshold, 0.99, 0.001)


def test_offering_quantiles(spark, data_dir, filings):
    rows = estimates.approx_offering_quantiles(spark, data_dir).collect()
    rows_by_key = {row[:2]: row for row in rows}
    positive_offerings = filings[filings.total_offering_amount > 0]
    for key, group in group_by_class_and_period(
        positive_offerings, positive_offerings.asset_class_group
    ):
        row = rows_by_key.pop(key)
        assert row.filing_count == len(group)
        assert list(row[3:]) == sorted(row[3:])
        for pct in sketches.OFFERING_PERCENTILES:
            assert_rank_within(
                group.total_offering_amount, row[f"p{pct}"], pct / 100, 0.01
            )
    assert not rows_by_key


def test_distinct_issuers_from_stored_sketches(spark, data_dir, filings, tmp_path):
    rows = estimates.approx_distinct_issuers(
        spark, data_dir, output_dir=str(tmp_path)
    ).collect()
    rows_by_key = {row[:2]: row for row in rows}
    valid_filings = filings[filings.cik.str.fullmatch("[0-9]{1,10}", na=False)]
    valid_filings = valid_filings.assign(
        issuer=valid_filings.cik.map(int), everything="All"
    )
    for asset_classes in (valid_filings.asset_class_group, valid_filings.everything):
        for key, group in group_by_class_and_period(valid_filings, asset_classes):
            row = rows_by_key.pop(key)
            assert row.filing_count == len(group)
            assert row.issuer_estimate == pytest.approx(
                group.issuer.nunique(), rel=0.05, abs=2
            )
    assert not rows_by_key

    issuer_sketches = spark.read.parquet(f"{tmp_path}/issuer_summaries")
    range_estimates = sketches.estimate_issuers_in_range(
        issuer_sketches, "2023Q3", "2024Q2"
    )
    exact_count = valid_filings[
        valid_filings.filing_quarter.between("2023Q3", "2024Q2")
    ].issuer.nunique()
    assert collect_by_key(range_estimates, "asset_class_group", "issuer_estimate")[
        "All"
    ] == pytest.approx(exact_count, 0.05)


def test_frequent_name_keys(spark, data_dir):
    key_counts = Counter(
        run_reference_sql("normalise_names", data_dir).df().issuer_name_clean.dropna()
    )
    actual = estimates.approx_frequent_filers(spark, data_dir)
    assert collect_by_key(
        actual, "issuer_name_clean", "estimated_rows", "total_rows"
    ) == {
        key: (count, key_counts.total())
        for key, count in key_counts.items()
        if count * 500 >= key_counts.total()
    }


def test_review_sample_is_stratified_uniform_and_deterministic(spark, data_dir):
    years = (
        run_reference_sql("clean_filings", data_dir)
        .select("ingest_seq, filing_year")
        .df()
    )
    flags = run_reference_sql("audit_filings", data_dir).df().merge(years)
    sample = quality.audit_review_sample(spark, data_dir)
    samples_by_stratum = dict(
        iter(sample.toArrow().to_pandas().groupby(["issue_type", "filing_year"]))
    )
    below_median = []
    for rule in RULE_NAMES:
        for year, stratum in flags[flags[rule]].groupby("filing_year").ingest_seq:
            sampled = samples_by_stratum.pop((rule, year))
            assert (
                len(sampled)
                == len(set(sampled.ingest_seq) & set(stratum))
                == min(25, len(stratum))
            )
            assert set(sampled.stratum_size) == {len(stratum)}
            assert sampled.weight.sum() == pytest.approx(len(stratum))
            if len(stratum) > 100:
                below_median += list(sampled.ingest_seq < stratum.median())
    assert not samples_by_stratum
    assert sum(below_median) / len(below_median) == pytest.approx(
        0.5, abs=2 / math.sqrt(len(below_median))
    )

    repartitioned = inputs.load_audited(spark, data_dir, AS_OF).repartition(7, "cik")
    assert collect_sorted_rows(sample_for_review(repartitioned)) == collect_sorted_rows(
        sample
    )
