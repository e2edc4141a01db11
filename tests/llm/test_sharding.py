import bisect
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit, xxhash64

from raisebook.llm.sharding import assign_shards, build_hash_ring, write_shards
from tests.llm.support import corpus, get_physical_plan
from tests.support import collect_by_key, collect_sorted_rows


def ids(spark, count):
    return spark.range(count).toDF("doc_id")


def reference_shard_assignment(hashes, num_shards):
    """Assign keys to shards using consistent hashing with bounded loads.

    In each pass, every unassigned key probes its next virtual node clockwise on the ring.
    """
    ring = build_hash_ring(num_shards)
    assignments = {}
    loads = Counter()
    start_index = {
        key: bisect.bisect_left(ring, (value,)) % len(ring)
        for key, value in hashes.items()
    }
    unassigned, hops = (
        sorted(hashes, key=lambda key: (start_index[key], hashes[key])),
        0,
    )
    while unassigned:
        for key in unassigned:
            shard = ring[(start_index[key] + hops) % len(ring)][1]
            if loads[shard] < len(range(shard, len(hashes), num_shards)):
                assignments[key] = (shard, loads[shard], hops)
                loads[shard] += 1
        unassigned, hops = [
            key for key in unassigned if key not in assignments
        ], hops + 1
    return assignments


@pytest.mark.parametrize(("rows", "shards"), [(20_011, 24), (5, 24), (50, 1), (0, 3)])
def test_assignments_match_reference_implementation(spark, rows, shards):
    hashes = collect_by_key(
        ids(spark, rows).withColumn("hash", xxhash64("doc_id")), "doc_id", "hash"
    )
    assignments = collect_by_key(
        assign_shards(ids(spark, rows), shards), "doc_id", "shard", "slot", "hops"
    )
    assert assignments == reference_shard_assignment(hashes, shards)
    loads = Counter(shard for shard, _, _ in assignments.values())
    assert {loads[shard] for shard in range(shards)} <= {
        rows // shards,
        rows // shards + 1,
    }


@pytest.mark.parametrize(("slack", "most_moved"), [(0, 0.12), (0.25, 0.06)])
def test_adding_a_shard_reassigns_few_rows(spark, slack, most_moved):
    before, after = (
        collect_by_key(
            assign_shards(ids(spark, 12_000), num_shards, slack=slack),
            "doc_id",
            "shard",
        )
        for num_shards in (24, 25)
    )
    assert max(Counter(before.values()).values()) <= 500 * (1 + slack)
    assert sum(before[key] != after[key] for key in before) <= most_moved * len(before)


def test_preserves_input_columns_for_edge_case_rows(spark):
    rows = [(1, None), (2, ""), (3, "x" * 2_000_000), (4, "same"), (5, "same")]
    documents_df = corpus(spark, [*rows, (5, "same"), (None, "lost")])
    sharded_df = assign_shards(documents_df.withColumn("shard", lit("old")), 2)
    assert sharded_df.columns == [*documents_df.columns, "shard", "slot", "hops"]
    assert collect_sorted_rows(sharded_df, "doc_id", "text", "hash") == [
        (*row, "mine") for row in rows
    ]
    assert collect_sorted_rows(sharded_df, "shard", "slot") == [
        (0, 0),
        (0, 1),
        (0, 2),
        (1, 0),
        (1, 1),
    ]


def test_writes_shards_without_python_udfs(spark, tmp_path):
    sharded_df = assign_shards(ids(spark, 100), 3)
    assert not re.search(
        "Python|Arrow|RDD|Cartesian|NestedLoop", get_physical_plan(sharded_df)
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    slots = [
        row.slot
        for row in spark.read.parquet(str(tmp_path / "shards/shard=2")).collect()
    ]
    assert slots == list(range(33))
