"""Test the models against simple baselines on held-out data, and on synthetic degenerate input."""

import datetime as dt
import json

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr, lower

from raisebook.models.forecast import forecast_monthly_filings
from raisebook.models.fund_type import predict_fund_type
from raisebook.models.name_matching import match_issuer_names
from raisebook.models.offering_size import impute_offering_amount
from raisebook.models.segments import segment_issuers
from raisebook.operators.cleaning import standardise
from raisebook.plans import estimates, inputs
from raisebook.sources.landing import read_landed
from tests.support import (
    AS_OF,
    NOON,
    assert_same_rows,
    collect_by_key,
    filing,
    collect_sorted_rows,
    run_reference_sql,
    table,
)


@pytest.fixture(scope="module")
def filings(sample_dir):
    return run_reference_sql("clean_filings", sample_dir).df().set_index("ingest_seq")


def to_indexed_pandas(df, key):
    return df.toArrow().to_pandas().set_index(key)


def read_evaluation_report(output_dir):
    return json.loads((output_dir / "evaluation.json").read_text())


def standardise_rows(spark, *rows):
    return standardise(table(spark, "raw_filings", rows), AS_OF)


def test_fund_type_model_beats_majority_class_baseline(
    spark, sample_dir, filings, tmp_path
):
    predictions_df = estimates.predict_fund_type(
        spark, sample_dir, output_dir=str(tmp_path)
    )
    actual = to_indexed_pandas(predictions_df, "ingest_seq")
    labelled = filings[filings.asset_class_group != "Other"]
    train = labelled[labelled.filing_year < 2025]
    test = labelled[labelled.filing_year == 2025]
    is_unclassified = filings.fund_type.fillna("Other").isin(["Other", "Unclassified"])
    assert actual.role.to_dict() == dict.fromkeys(test.index, "test") | dict.fromkeys(
        filings.index[is_unclassified], "fill"
    )
    assert (
        actual.predicted_type.isin(train.fund_type).all()
        and actual.confidence.between(0, 1).all()
    )
    accuracy = (actual.predicted_type[test.index] == test.fund_type).mean()
    baseline = (test.fund_type == train.fund_type.mode()[0]).mean()
    assert accuracy >= baseline + 0.2
    assert list(read_evaluation_report(tmp_path).values()) == pytest.approx(
        [len(test), accuracy, baseline]
    )

    relabelled_df = inputs.load_standardised(spark, sample_dir, AS_OF).withColumn(
        "fund_type",
        expr(
            "IF(filing_year = 2025 AND asset_class_group <> 'Other', 'Hedge Fund', fund_type)"
        ),
    )
    assert_same_rows(
        collect_sorted_rows(predict_fund_type(relabelled_df, 2025).rows()),
        collect_sorted_rows(predictions_df),
    )


def test_offering_imputation_beats_median_baseline(
    spark, sample_dir, filings, tmp_path
):
    predictions_df = estimates.impute_offering_amount(
        spark, sample_dir, output_dir=str(tmp_path)
    )
    actual = to_indexed_pandas(predictions_df, "ingest_seq").join(filings)
    labelled = filings[filings.total_offering_amount > 0]
    log_amounts = np.log(labelled.total_offering_amount)
    train = log_amounts[labelled.filing_year < 2025]
    test = log_amounts[labelled.filing_year == 2025]
    assert actual.role.to_dict() == dict.fromkeys(test.index, "test") | dict.fromkeys(
        filings.index[filings.total_offering_amount.isna()], "fill"
    )
    assert np.isfinite(np.log(actual.estimated_offering)).all()
    assert not (actual.estimated_offering < actual.amount_sold).any()
    mean_log_error = (np.log(actual.estimated_offering[test.index]) - test).abs().mean()
    assert mean_log_error <= 0.6 * (test - train.median()).abs().mean()
    assert read_evaluation_report(tmp_path)["mean_log_error"] == pytest.approx(
        mean_log_error
    )


def test_models_return_valid_predictions_for_edge_cases(spark, awkward_dir):
    filings_df = inputs.load_standardised(spark, awkward_dir, AS_OF)
    type_predictions = to_indexed_pandas(
        predict_fund_type(filings_df, 2024).rows(), "ingest_seq"
    )
    amount_predictions = to_indexed_pandas(
        impute_offering_amount(filings_df, 2024).rows(), "ingest_seq"
    )
    assert type_predictions.index.min() < 0 and amount_predictions.index.min() < 0
    assert (
        type_predictions.predicted_type.notna().all()
        and type_predictions.confidence.between(0, 1).all()
    )
    assert np.isfinite(np.log(amount_predictions.estimated_offering)).all()
    assert np.isfinite(to_indexed_pandas(segment_issuers(filings_df), "issuer_id")).all(
        axis=None
    )


@pytest.mark.parametrize(
    ("examples", "expected"), [(0, (None, None)), (1, ("Hedge Fund", 1e6))]
)
def test_models_handle_zero_or_one_training_example(spark, examples, expected):
    unlabelled_row = filing(
        9, **dict.fromkeys(["issuer_name", "fund_type", "total_offering_amount"])
    )
    filings_df = standardise_rows(
        spark, unlabelled_row | {"num_investors": "-1"}, *[filing(1)] * examples
    )
    (type_prediction,) = predict_fund_type(filings_df, 2025).rows().collect()
    (amount_prediction,) = impute_offering_amount(filings_df, 2025).rows().collect()
    assert (
        type_prediction.predicted_type,
        amount_prediction.estimated_offering,
    ) == pytest.approx(expected)


def test_name_matching_beats_name_key_baseline(spark, sample_dir, tmp_path):
    predictions_df = estimates.match_issuer_names(
        spark, sample_dir, output_dir=str(tmp_path)
    )
    reviews_df = read_landed(spark, sample_dir, "name_reviews")
    actual = to_indexed_pandas(predictions_df, "review_id").join(
        to_indexed_pandas(reviews_df, "review_id")
    )
    test = actual[actual.role == "test"]
    assert (
        len(actual)
        == reviews_df.where("same_issuer IS NULL OR year(queued_at) >= 2025").count()
    )
    assert (actual.is_match == (actual.match_probability >= 0.5)).all()
    assert (
        actual.match_probability[actual.left_name.fillna("").str.strip() == ""] == 0
    ).all()
    metrics = read_evaluation_report(tmp_path)
    assert (test.is_match == test.same_issuer).mean() == pytest.approx(
        metrics["accuracy"]
    )
    assert metrics["accuracy"] >= metrics["baseline_accuracy"] + 0.05

    perturbed_df = reviews_df.withColumns(
        {
            "left_name": expr(r"concat('\t', upper(right_name))"),
            "right_name": lower("left_name"),
            "same_issuer": expr(
                "IF(year(queued_at) < 2025, same_issuer, NOT same_issuer)"
            ),
        }
    )
    perturbed_scores = collect_by_key(
        match_issuer_names(perturbed_df, 2025).rows(), "review_id", "match_probability"
    )
    assert perturbed_scores == pytest.approx(actual.match_probability.to_dict())


@pytest.mark.parametrize(
    ("sample", "chosen"),
    [
        *(("sf0.01", "true"), ("sf0.1", "true")),
        *(("sf0.1", "review_id % 2 = 0"), ("sf0.1", "review_id % 2 = 1")),
    ],
)
def test_name_matching_converges_on_review_subsets(spark, data_root, sample, chosen):
    expected_matches = {
        ("Northgate Ventures LP", "Norwood Ventures LP"): False,
        ("Фонд Альфа", "Банк Омега"): False,
        ("Capital Partners LLC", "Fund Group Inc"): False,
        ("Northgate Ventures III LP", "NORTHGAET VENTURES 3, L.P."): True,
        ("Фонд Альфа", "фонд альфа LLC"): True,
    }
    pending_reviews = [
        {"review_id": -n, "queued_at": NOON, "left_name": left, "right_name": right}
        for n, (left, right) in enumerate(expected_matches, start=1)
    ]
    reviews_df = read_landed(spark, str(data_root / sample), "name_reviews").where(
        chosen
    )
    reviews_df = reviews_df.unionByName(table(spark, "name_reviews", pending_reviews))
    predictions = match_issuer_names(reviews_df, 2025)
    metrics = predictions.evaluation().first()
    actual = to_indexed_pandas(predictions.rows(), "review_id")
    assert metrics.accuracy >= metrics.baseline_accuracy + 0.05
    assert actual.match_probability.between(1e-6, 1 - 1e-6).mean() > 0.9
    assert [actual.is_match[row["review_id"]] for row in pending_reviews] == list(
        expected_matches.values()
    )


@pytest.mark.parametrize("verdicts", [(), (True,), (True, False)])
def test_name_matching_with_few_or_no_labels(spark, verdicts):
    pair = {
        "queued_at": dt.datetime(2024, 1, 1),
        "left_name": "Zov II",
        "right_name": "ZOV II LP",
    }
    rows = [
        pair | {"review_id": n, "same_issuer": v}
        for n, v in enumerate((None, *verdicts))
    ]
    (prediction,) = (
        match_issuer_names(table(spark, "name_reviews", rows), 2025).rows().collect()
    )
    assert prediction.match_probability == pytest.approx(
        0.5 if False in verdicts else 1
    )


def test_segments_are_compact_and_non_empty(spark, sample_dir, filings):
    actual = to_indexed_pandas(
        estimates.segment_issuers(spark, sample_dir), "issuer_id"
    ).sort_index()
    valid_filings = filings[
        filings.cik.str.fullmatch("[0-9]{1,10}", na=False) & (filings.num_investors > 0)
    ]
    valid_filings = valid_filings.dropna(subset="pct_capital_raised")
    filing_features = np.log(
        valid_filings[["total_offering_amount", "num_investors"]]
    ).join(valid_filings.pct_capital_raised)
    by_issuer = filing_features.groupby(valid_filings.cik.str.zfill(10))
    features = pd.concat([np.log(by_issuer.size()), by_issuer.mean()], axis=1)
    assert actual.iloc[:, :4].to_numpy() == pytest.approx(features.to_numpy())

    scaled_features = (features - features.mean()) / features.std()
    centroids = scaled_features.groupby(actual.segment).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == list(range(6))
    assert (squared_distances.argmin(axis=1) == actual.segment).mean() >= 0.95
    squared_errors = squared_distances[np.arange(len(actual)), actual.segment]
    assert squared_errors.sum() <= 0.55 * (scaled_features.to_numpy() ** 2).sum()


@pytest.mark.parametrize("kinds", [1, 2])
def test_issuers_with_identical_features_share_a_segment(spark, kinds):
    filings_df = standardise_rows(
        spark, *[filing(n, num_investors=str(1 + n % kinds)) for n in range(8)]
    )
    actual = (
        segment_issuers(filings_df)
        .select("mean_log_investors", "segment")
        .distinct()
        .collect()
    )
    assert len(actual) == len({row.segment for row in actual}) == kinds


def test_forecast_beats_seasonal_naive_baseline_without_leakage(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    key_columns = ["asset_class_group", "filing_month"]
    forecast = to_indexed_pandas(
        estimates.forecast_monthly_filings(spark, data_dir), key_columns
    )
    counts = (
        run_reference_sql("clean_filings", data_dir)
        .select(*key_columns)
        .df()
        .value_counts()
    )
    assert forecast.actual_filings.to_dict() == {
        k: n for k, n in counts.items() if k[1] > "2025"
    }
    assert list(forecast.last_year_filings) == [
        counts[c, f"2024{m[4:]}"] for c, m in forecast.index
    ]
    errors = forecast.sub(forecast.actual_filings, axis=0).abs().sum()
    assert errors.forecast_filings < errors.last_year_filings

    train_df = inputs.load_standardised(spark, data_dir, dt.date(2024, 12, 31))
    train_only_forecast = to_indexed_pandas(
        forecast_monthly_filings(train_df, 2025), key_columns
    )
    assert train_only_forecast.forecast_filings.to_dict() == pytest.approx(
        forecast.forecast_filings.to_dict()
    )


def test_forecast_stays_low_for_class_with_one_observation(spark):
    new_class_row = filing(2, filing_date="2025-01-01", fund_type="Private Debt")
    forecast = forecast_monthly_filings(
        standardise_rows(spark, filing(1), new_class_row), 2025
    ).collect()
    assert [row.asset_class_group for row in forecast] == ["Hedge Funds"] * 12
    assert 0 < sum(row.forecast_filings for row in forecast) < 3


@pytest.mark.parametrize("per_month", [(1, 3, 9, 27), (0, 0, 9, 27), (1, 3, 0, 27)])
def test_forecast_extrapolates_exponential_growth_despite_missing_years(
    spark, per_month
):
    rows = [
        filing(1, filing_date=f"{year}-{month:02d}-01")
        for year, count in enumerate(per_month, start=2021)
        for month in list(range(1, 13)) * count
    ]
    forecast = forecast_monthly_filings(standardise_rows(spark, *rows), 2025).collect()
    assert [row.forecast_filings for row in forecast] == pytest.approx([81] * 12)
