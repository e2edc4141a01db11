"""Sharding by consistent hashing with bounded loads.

Each shard owns many virtual nodes on a ring of 64-bit hashes. A key maps to the first node
clockwise from its hash, and overflows to the next node while the current node's shard is full
(Mirrokni, Thorup and Zadimoghaddam, "Consistent Hashing with Bounded Loads", 2018).

All keys on the arc before a node follow the same probe sequence, so overflow can be computed from
per-arc row counts. Rows are then assigned to shards by rank within their arc, in a single shuffle.
"""

import hashlib
import json
import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    from_json,
    get,
    inline,
    lit,
    row_number,
    shiftright,
    struct,
    when,
    xxhash64,
)

from raisebook.llm.corpus import deduplicate_by_key

VIRTUAL_NODES = 128

# Rows are ranked within 2 ** _CELL_BITS cells of the ring, so that no task ranks a whole arc.
_CELL_BITS = 16


class _ShardAllocation(NamedTuple):
    """An allocation of `rows` keys from an arc to a shard, after skipping `hops` nodes of full shards."""

    arc: int
    first_rank: int
    rows: int
    shard: int
    first_slot: int
    hops: int


def assign_shards(
    documents: DataFrame,
    num_shards: int,
    *,
    key: Sequence[str] = ("doc_id",),
    slack: float = 0.0,
    virtual_nodes: int = VIRTUAL_NODES,
) -> DataFrame:
    """Add each row's `shard`, its `slot` in that shard (contiguous from 0) and its overflow `hops`.

    Without `slack`, shard row counts differ by at most one. With it, no shard exceeds the mean by
    more than that fraction, rounded up, and fewer rows move when a shard or rows are added.
    Assignment depends only on `key`, so identical texts do not cause skew. Rows with a null key are
    dropped and the rest are deduplicated by key.
    """
    if num_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "shards and virtual_nodes must be positive, and slack not negative"
        )
    ring = build_hash_ring(num_shards, virtual_nodes)
    hashed = deduplicate_by_key(documents, key).select(
        struct("*").alias("row"),
        struct(*key).alias("key"),
        xxhash64(*key).alias("hash"),
    )
    arc = _find_arc_index(col("hash"), [position for position, _ in ring])
    hashed = hashed.withColumns(
        {"arc": arc, "cell": shiftright("hash", 64 - _CELL_BITS)}
    )

    arc_counts = dict(hashed.groupBy("arc").count().collect())
    capacities = _compute_shard_capacities(sum(arc_counts.values()), num_shards, slack)
    allocations = _allocate_arcs_to_shards(
        arc_counts, [shard for _, shard in ring], capacities
    )
    fields = ", ".join(f"{name}: BIGINT" for name in _ShardAllocation._fields)
    allocations_df = documents.sparkSession.range(1, numPartitions=1).select(
        inline(
            _json_literal(
                [allocation._asdict() for allocation in allocations],
                f"ARRAY<STRUCT<{fields}>>",
            )
        )
    )

    rank_offset = col("rank") - col("first_rank")
    new_columns = {
        "shard": col("shard").cast("int"),
        "slot": col("first_slot") + rank_offset,
        "hops": col("hops").cast("int"),
    }
    row = col("row")
    for name, value in new_columns.items():
        row = row.withField(name, value)
    # Safe to broadcast: each allocation exhausts an arc or fills a shard, which bounds their number.
    joined = _with_arc_rank(hashed).join(broadcast(allocations_df), "arc")
    assigned = joined.filter((rank_offset >= 0) & (rank_offset < col("rows")))
    return assigned.select(row.alias("row")).select("row.*")


def write_shards(df: DataFrame, path: str) -> None:
    """Write Parquet files to the new directory `path`, partitioned by shard and sorted by slot."""
    sorted_df = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def build_hash_ring(
    num_shards: int, virtual_nodes: int = VIRTUAL_NODES
) -> list[tuple[int, int]]:
    """Return sorted (position, shard) pairs. A shard's positions do not depend on other shards."""

    def hash_node(shard: int, node: int) -> int:
        return int.from_bytes(
            hashlib.sha256(f"{shard}:{node}".encode()).digest()[:8], signed=True
        )

    return sorted(
        (hash_node(shard, node), shard)
        for shard in range(num_shards)
        for node in range(virtual_nodes)
    )


def _json_literal(value: list, data_type: str) -> Column:
    return from_json(lit(json.dumps(value)), data_type)


def _find_arc_index(key_hash: Column, positions: list[int]) -> Column:
    """Return the index of the first virtual node at or after `key_hash`, using binary search."""
    positions_col = _json_literal(positions, "ARRAY<BIGINT>")
    steps = [2**bit for bit in reversed(range(len(positions).bit_length()))]

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(positions_col, index + step - 1) < key_hash, index + step
        ).otherwise(index)

    return coalesce(aggregate(lit(steps), lit(0), advance) % len(positions), lit(0))


def _with_arc_rank(df: DataFrame) -> DataFrame:
    """Add each row's zero-based `rank` within its arc."""
    arc_window = Window.partitionBy("arc").orderBy("cell")
    cell_offset = F.sum("count").over(arc_window) - col("count")
    cell_offsets = (
        df.groupBy("arc", "cell")
        .count()
        .select("arc", "cell", cell_offset.alias("before"))
    )
    rank_in_cell = row_number().over(
        Window.partitionBy("arc", "cell").orderBy("hash", "key")
    )
    ranked = df.withColumn("in_cell", rank_in_cell).join(cell_offsets, ["arc", "cell"])
    return ranked.withColumn("rank", col("before") + col("in_cell") - 1)


def _compute_shard_capacities(
    num_rows: int, num_shards: int, slack: float
) -> list[int]:
    if slack:
        return [math.ceil((1 + slack) * num_rows / num_shards)] * num_shards
    return [
        num_rows // num_shards + (shard < num_rows % num_shards)
        for shard in range(num_shards)
    ]


def _allocate_arcs_to_shards(
    arc_counts: dict[int, int], node_shards: list[int], capacities: list[int]
) -> list[_ShardAllocation]:
    """Allocate rows in rounds: each arc tries its own node, then overflow moves to the next node."""
    loads = [0] * len(capacities)
    pending = dict(sorted(arc_counts.items()))
    allocations, hops = [], 0
    while pending:
        for arc, remaining in pending.items():
            shard = node_shards[(arc + hops) % len(node_shards)]
            if num_rows := min(remaining, capacities[shard] - loads[shard]):
                first_rank = arc_counts[arc] - remaining
                allocations.append(
                    _ShardAllocation(
                        arc, first_rank, num_rows, shard, loads[shard], hops
                    )
                )
                loads[shard] += num_rows
                pending[arc] -= num_rows
        pending = {arc: remaining for arc, remaining in pending.items() if remaining}
        hops += 1
    return allocations
