"""Test skew-resistant operators against brute-force results, using the large-data code paths."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql.functions import col, collect_list, lit, sort_array, spark_partition_id

from raisebook.scaling import joins
from raisebook.scaling.components import connected_components
from raisebook.scaling.ordering import with_ordered_columns
from raisebook.scaling.selection import RankQuery, exact_percentile, values_at_ranks
from tests.support import (
    collect_by_key,
    create_dataframe,
    in_order,
    collect_sorted_rows,
)


def generate_skewed_keys(count, seed=1):
    """Generate keys where about a third are `hot`, a sixth are null and the rest are uniform."""
    rng = random.Random(seed)
    return [
        rng.choice(["hot", "hot", None, *[f"k{rng.randrange(90)}"] * 3])
        for _ in range(count)
    ]


@pytest.mark.usefixtures("as_if_large")
class TestJoins:
    def test_lookup_join_does_not_drop_or_duplicate_rows(self, spark):
        keys = generate_skewed_keys(900)
        values = {"hot": 1, None: 2, "k1": 3, "unused": 4}
        facts_df = create_dataframe(spark, enumerate(keys), "id long, key string")
        lookup_df = create_dataframe(spark, values.items(), "key string, value int")
        joined_df = joins.lookup_join(facts_df, lookup_df, ["key"], spread_by="id")
        assert collect_by_key(joined_df, "id", "value") == {
            n: values.get(k) for n, k in enumerate(keys)
        }

    def test_lookup_join_distributes_hot_key_across_partitions(self, spark):
        facts_df = spark.range(4000).selectExpr(
            "id", "CAST(IF(id < 3000, 0, id) AS INT) AS key"
        )
        lookup_df = spark.range(4000).selectExpr("id AS key", "'found' AS value")
        joined_df = joins.lookup_join(
            facts_df, lookup_df, ["key"], spread_by="id", how="inner"
        )
        partition_sizes = Counter(
            pid for (pid,) in joined_df.select(spark_partition_id()).collect()
        )
        assert sum(partition_sizes.values()) == 4000
        assert max(partition_sizes.values()) < 4000 / 4

    def test_grid_join_handles_skew_on_both_sides(self, spark):
        left_keys = generate_skewed_keys(150)
        right_keys = generate_skewed_keys(120, seed=2)
        joined_df = joins.grid_join(
            create_dataframe(spark, enumerate(left_keys), "a long, key string"),
            create_dataframe(spark, enumerate(right_keys), "b long, key string"),
            ["key"],
            left_id="a",
            right_id="b",
        )
        expected = [
            (a, b)
            for a, x in enumerate(left_keys)
            for b, y in enumerate(right_keys)
            if x == y
        ]
        assert collect_sorted_rows(joined_df, "a", "b") == in_order(expected)

    def test_as_of_join_matches_latest_event_on_or_before_day(self, spark):
        rng = random.Random(3)
        facts = [
            (n, key, rng.randrange(40))
            for n, key in enumerate(generate_skewed_keys(600))
        ]
        events = {
            (key, rng.randrange(5, 40)) for key in generate_skewed_keys(60, seed=4)
        }
        joined_df = joins.as_of_join(
            create_dataframe(spark, facts, "id long, key string, day int"),
            create_dataframe(
                spark, [(k, d, d) for k, d in events], "key string, day int, since int"
            ),
            ["key"],
            "day",
            spread_by="id",
        )
        assert collect_by_key(joined_df, "id", "since") == {
            n: max((d for k, d in events if k == key and d <= day), default=None)
            for n, key, day in facts
        }


def test_fits_broadcast_accounts_for_string_size(spark):
    assert joins.fits_broadcast(
        spark.range(100).selectExpr("repeat('x', 1000) AS text")
    )
    assert not joins.fits_broadcast(
        spark.range(100).selectExpr("repeat('x', 1000000) AS text")
    )


@pytest.mark.usefixtures("as_if_large")
def test_ordered_columns_are_correct_across_block_boundaries(spark):
    rng = random.Random(5)
    rows = [
        (n, key, rng.choice([None, 1, 5, -2]))
        for n, key in enumerate(generate_skewed_keys(700))
    ]
    value_col = col("value")
    result_df = with_ordered_columns(
        create_dataframe(
            spark, rng.sample(rows, len(rows)), "id long, key string, value int"
        ),
        ["id"],
        within=["key"],
        sum_before={"total": value_col},
        previous={"before": value_col},
        following={"after": value_col},
    )
    expected = {}
    for _, group in groupby(
        sorted(rows, key=lambda r: (str(r[1]), r[0])), key=lambda r: r[1]
    ):
        ids, _, values = zip(*group)
        padded = [None, *values, None]
        for i, row_id in enumerate(ids):
            expected[row_id] = (sum(filter(None, values[:i])), padded[i], padded[i + 2])
    assert collect_by_key(result_df, "id", "total", "before", "after") == expected


@pytest.mark.parametrize(
    "values",
    [
        [7.0],
        [1.0, 2.0],
        [float(n) for n in range(101)],
        [5.0] * 300 + [0.0] * 5,
        [1e9 + n * 1e-6 for n in range(3000)] + [1e9 + 1000],
        [-1.7e308, -1.0, 0.0, 5e-324, 1e-323, 2e-323, 1.7e308],
    ],
    ids=["one", "two", "exact rank", "ties", "crowded", "extreme"],
)
def test_exact_percentile_matches_numpy(spark, values):
    df = create_dataframe(spark, [(v,) for v in [*values, None]], "x double")
    for fraction in (0.5, 0.99):
        expected = np.quantile(values, fraction)
        assert exact_percentile(df, col("x"), fraction) == pytest.approx(
            expected, 1e-15, 0
        )


def test_exact_percentile_returns_none_for_all_null_input(spark):
    assert (
        exact_percentile(create_dataframe(spark, [(None,)], "x double"), col("x"), 0.99)
        is None
    )


def test_values_at_ranks_distinguishes_longs_beyond_double_precision(spark):
    near_max_long = col("id") + (2**63 - 1000)
    queries = {
        "up": RankQuery(near_max_long, lambda count: count - 3),
        "down": RankQuery(-near_max_long, lambda count: lit(1)),
        "beyond": RankQuery(near_max_long, lambda count: count),
    }
    results = values_at_ranks(spark.range(1000), queries)
    assert {name: result.value for name, result in results.items()} == {
        "up": 2**63 - 3,
        "down": 2 - 2**63,
    }


def test_connected_components_handles_long_chain_star_and_pairs(spark):
    components = [
        range(1500),
        range(2000, 2500),
        *[range(n, n + 2) for n in range(-400, -2, 2)],
    ]
    chain, star, *pairs = components
    edges = [
        *zip(chain, chain[1:]),
        *[(n, star[7]) for n in star],
        *map(tuple, pairs),
        (-1, -1),
    ]
    result_df = connected_components(
        create_dataframe(spark, edges, "node long, neighbour long")
    )
    members = (
        result_df.groupBy("component").agg(sort_array(collect_list("node"))).collect()
    )
    assert sorted(nodes for _, nodes in members) == sorted(map(list, components))


@pytest.mark.parametrize("kind", ["string", "binary"])
def test_fits_broadcast_applies_byte_limit_to_variable_length_values(
    spark, monkeypatch, kind
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 100)
    for size, should_fit in ((10, True), (200, False)):
        df = spark.range(1).select(lit("x" * size).cast(kind).alias("value"))
        assert joins.fits_broadcast(df) == should_fit
