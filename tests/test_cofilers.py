"""Test that long co-filer lists match a full pairwise expansion, using synthetic search hits."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import spark_partition_id

from raisebook.operators.cofilers import CofilerNetwork
from raisebook.scaling.joins import grid_join
from raisebook.sources.landing import read_landed
from raisebook.sources.search_pages import get_unnumbered_hits
from tests.support import (
    assert_matches_reference_sql,
    collect_by_key,
    create_dataframe,
    make_search_hit,
    write_landing_tables,
    make_search_page,
    collect_sorted_rows,
)


def test_overlapping_long_and_short_lists(spark, tmp_path):
    rng = random.Random(1)
    sizes = [
        *(rng.randint(1, 4) for _ in range(60)),
        *(rng.randint(5, 30) for _ in range(6)),
    ]
    hits = [
        make_search_hit(None, ciks=[str(n) for n in rng.sample(range(200), size)])
        for size in sizes
    ]
    landing_dir = write_landing_tables(
        tmp_path, search_pages=[make_search_page(1, hits + hits[-3:])]
    )
    hits_df = get_unnumbered_hits(
        read_landed(spark, landing_dir, "search_pages"), "ciks"
    )
    network = CofilerNetwork.of(hits_df, longest_short_list=4)
    assert_matches_reference_sql(network.families(), "cofiler_families", landing_dir)
    assert_matches_reference_sql(network.influence(), "cofiler_influence", landing_dir)


def test_list_of_all_issuers_is_not_expanded_into_pairs(spark):
    num_issuers = 50_000
    ciks_expr = f"IF(id = 0, sequence(1, {num_issuers}), array(id, id + 1))"
    hits_df = spark.range(num_issuers).selectExpr(
        f"CAST({ciks_expr} AS ARRAY<STRING>) AS ciks"
    )
    network = CofilerNetwork.of(hits_df)
    assert network.pairs.isEmpty()
    scores = network.influence(iterations=1).groupBy("partner_count").max("influence")
    assert collect_sorted_rows(scores) == [
        (num_issuers - 1, pytest.approx(1 / num_issuers))
    ]


@pytest.mark.usefixtures("as_if_large")
def test_overlapping_long_lists_give_exact_counts_without_partition_skew(
    spark, monkeypatch
):
    rng = random.Random(2)
    cofiler_lists = [rng.sample(range(1500), size) for size in (1200, 500, *[120] * 25)]
    partition_sizes = []

    def spy_grid_join(*args, **kwargs):
        joined = grid_join(*args, **kwargs)
        partition_counts = joined.groupBy(spark_partition_id()).count()
        partition_sizes.extend(row_count for _, row_count in partition_counts.collect())
        return joined

    monkeypatch.setattr("raisebook.operators.cofilers.grid_join", spy_grid_join)
    hits_df = create_dataframe(
        spark,
        [([str(n) for n in ciks],) for ciks in cofiler_lists],
        "ciks array<string>",
    )
    actual = collect_by_key(
        CofilerNetwork.of(hits_df).families(), "issuer_id", "partner_count"
    )

    partners = defaultdict(set)
    for ciks in cofiler_lists:
        for issuer in ciks:
            partners[f"{issuer:010d}"].update(ciks)
    assert actual == {
        issuer: len(cofilers) - 1 for issuer, cofilers in partners.items()
    }
    assert len(partition_sizes) == 8 and max(partition_sizes) < 1.3 * min(
        partition_sizes
    )
    assert sum(partition_sizes) < sum(len(ciks) ** 2 for ciks in cofiler_lists[1:])
