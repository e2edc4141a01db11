from collections import Counter

import pytest
from pyspark.sql.functions import length

from raisebook.llm import mixing
from tests.llm.support import CONFLICTING_COLUMNS, with_conflicting_columns
from tests.support import collect_by_key, create_dataframe, collect_sorted_rows

SAMPLE_WEIGHTS = mixing.weight_round_robin([1, 2, 3])


def make_documents(spark, rows):
    return with_conflicting_columns(
        create_dataframe(spark, rows, "doc_id long, source string, text string")
    )


def redistribute_capped_shares(sizes, weights):
    """Iteratively cap each source's target at 3x its size and redistribute the excess by weight."""
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        unit_share = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[s] for s in uncapped
        )
        newly_capped = {
            s: 3 * sizes[s] for s in uncapped if unit_share * weights[s] > 3 * sizes[s]
        }
        if not newly_capped:
            return capped | {
                source: unit_share * weights[source] for source in uncapped
            }
        capped |= newly_capped


@pytest.mark.usefixtures("as_if_large")
def test_targets_are_capped_and_excess_is_redistributed(spark):
    sizes = {"": 900, "B": 10, "a": 0, "b": 45, "\uffff": 4000, "😀": 330, None: 2}
    weights = dict(zip(sizes, [1, 2, 3] * 3))
    rows = [
        (n, source, "a\xa0b\x0b" * sizes[source] or None)
        for n, source in enumerate(sizes)
    ]
    rates_df = mixing.compute_sampling_rates(
        make_documents(spark, rows), SAMPLE_WEIGHTS
    )
    assert collect_by_key(rates_df, "source", "source_size") == sizes
    assert collect_by_key(rates_df, "source", "weight") == weights
    assert collect_by_key(rates_df, "source", "target") == pytest.approx(
        redistribute_capped_shares(sizes, weights)
    )


@pytest.mark.usefixtures("as_if_large")
def test_resampling_matches_rates_and_is_deterministic(spark):
    sources = ["web"] * 6000 + ["books"] * 1500 + [None] * 100 + ["spam"] * 400
    documents_df = make_documents(
        spark, [(n, source, "two words") for n, source in enumerate(sources)]
    )
    weighting = mixing.weight_by_name({"web": 1, "books": 1, None: 1})
    rates_df = mixing.compute_sampling_rates(documents_df, weighting)
    expected = {"web": 3850, "books": 3850, None: 300}

    resampled_df = mixing.resample_documents(documents_df, rates_df)
    copy_counts = Counter((row.source, row.doc_id) for row in resampled_df.collect())
    assert Counter(source for source, _ in copy_counts.elements()) == pytest.approx(
        expected, rel=0.03
    )
    assert {(source, n) for (source, _), n in copy_counts.items()} == {
        ("web", 1),
        ("books", 2),
        ("books", 3),
        (None, 3),
    }
    sampled_rows = collect_sorted_rows(resampled_df, "doc_id", "copy")
    assert (
        collect_sorted_rows(
            mixing.resample_documents(documents_df.repartition(5), rates_df),
            "doc_id",
            "copy",
        )
        == sampled_rows
    )
    assert (
        collect_sorted_rows(
            mixing.resample_documents(documents_df, rates_df, seed=1), "doc_id", "copy"
        )
        != sampled_rows
    )
    assert all(resampled_df.first()[name] == "mine" for name in CONFLICTING_COLUMNS)


def test_edge_case_rows_get_copy_counts(spark):
    rows = [
        (1, "a", "x " * 500_000),
        (2, "a", "x"),
        (2, "a", "x"),
        (None, "a", None),
        (3, "b", ""),
    ]
    documents_df = make_documents(spark, rows)
    result_df = mixing.with_copy_counts(
        documents_df, mixing.compute_sampling_rates(documents_df, SAMPLE_WEIGHTS)
    )
    assert collect_sorted_rows(result_df, "doc_id", "copies") == [
        (1, 1),
        (2, 1),
        (2, 1),
        (3, 0),
        (None, 1),
    ]


def test_targets_equal_caps_when_budget_exceeds_all_caps(spark):
    documents_df = make_documents(spark, [(1, "a", "abc"), (2, "b", "abcde")])
    rates_df = mixing.compute_sampling_rates(
        documents_df, SAMPLE_WEIGHTS, size=length("text"), budget=10
    )
    assert collect_by_key(rates_df, "source", "target") == {"a": 9, "b": 15}


def test_empty_table(spark):
    documents_df = make_documents(spark, [])
    assert (
        mixing.resample_documents(
            documents_df, mixing.compute_sampling_rates(documents_df, SAMPLE_WEIGHTS)
        ).collect()
        == []
    )
