"""Build the repeated subgraph of a corpus's De Bruijn graph and compact it into unitigs.

Every k-mer (k consecutive words) is an edge from the node of its first k - 1 words to the node of
its last k - 1, and a document is a walk. An edge is identified by its source coordinates: the
document and position of its first occurrence. So edge (d, p) connects node (d, p) to (d, p + 1).

The *colour* of a repeated edge is a hash of the set of walks that use it. When two consecutive
edges have the same colour, every walk that enters their shared node by the first leaves by the
second and no other walk joins, so the graph does not branch there. A unitig is a maximal
non-branching path, and each of its walks traverses it in full. Tasks compact short segments and
Spark joins merge them, similar to Chikhi, Limasset and Medvedev, "Compacting de Bruijn graphs from
sequencing data", 2016.

Edges are compared by fingerprint, so unitigs are only candidates, which `find_repeated_spans`
verifies. Edges are packed into binary columns for the shuffle, at about nine bytes each.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, when, xxhash64

from raisebook.llm.batches import (
    Batches,
    to_binary_array,
    split_by_text_size,
    rebatch_by_group,
    run_start_mask,
    from_binary_array,
    map_batches,
    sizes_to_parent_indices,
    concat_ranges,
    find_run_slices,
)
from raisebook.llm.corpus import ScratchDir, get_shuffle_partitions
from raisebook.llm.words import (
    WHITESPACE_TABLE,
    GOLDEN_RATIO_64,
    Words,
    mix64,
    window_hashes,
)
from raisebook.scaling.joins import lookup_join

# Target amount of input text per bucket. A task holds one bucket of edges in memory at a time.
TEXT_BYTES_PER_BUCKET = 2**22

# Size of the fingerprint that identifies an edge within its bucket. Other hash bits select the
# bucket, so the collision rate is independent of corpus size.
FINGERPRINT_BYTES = 5

# Maximum edges per compacted segment, so that even a single long repeat is spread across tasks.
MAX_SEGMENT_EDGES = 256

_BATCH_BYTES = 2**22

# A repeat occurrence at (doc_id, start) of `edges` consecutive edges that first occur at
# (source_id, source_start).
_STEP_DTYPE = np.dtype(
    [
        ("doc_id", np.int64),
        ("start", np.int32),
        ("source_id", np.int64),
        ("source_start", np.int32),
        ("colour", np.int64),
        ("edges", np.int32),
    ]
)
_EDGE_COLUMNS = ("doc_id", "start", "prints", "steps")
_START_NODE_COLUMNS = ["source_id", "source_start", "colour"]


def find_unitig_occurrences(texts: DataFrame, k: int, scratch: ScratchDir) -> DataFrame:
    """Return one row per occurrence (`doc_id`, `start`) of each `unitig`, with its length `edges`.

    `is_source` marks a unitig's first occurrence. Every k-mer whose fingerprint matches an earlier
    one is covered by exactly one non-source row. `texts` must have unique ids.
    """
    steps = scratch.store(_build_compacted_segments(texts, k), "stretches")
    unitigs = scratch.store(
        _merge_segment_chains(steps.select(*_START_NODE_COLUMNS, "edges").distinct()),
        "unitigs",
    )
    sources = unitigs.selectExpr(
        "*", "source_id AS doc_id", "source_start AS start", "true AS is_source"
    )
    # A walk traverses the whole unitig, so its first segment is enough to locate the occurrence.
    walks = lookup_join(
        steps.drop("edges"),
        unitigs,
        _START_NODE_COLUMNS,
        spread_by="doc_id",
        how="inner",
    )
    return sources.unionByName(walks.withColumn("is_source", lit(False))).select(
        xxhash64(*_START_NODE_COLUMNS).alias("unitig"),
        "doc_id",
        "start",
        "edges",
        "is_source",
    )


def _merge_segment_chains(segments: DataFrame) -> DataFrame:
    """Link each segment to the same-colour segment ending at its start node; merge the chains."""
    end_nodes = segments.selectExpr(
        "source_id",
        "source_start + edges AS source_start",
        "colour",
        "true AS continues",
    )
    chain_start = when(col("continues").isNull(), col("source_start"))
    source_window = Window.partitionBy("source_id", "colour").orderBy("source_start")
    return (
        segments.join(end_nodes, _START_NODE_COLUMNS, "left")
        .withColumn("source_start", F.max(chain_start).over(source_window))
        .groupBy(*_START_NODE_COLUMNS)
        .agg(F.sum("edges").cast("int").alias("edges"))
    )


def _build_compacted_segments(texts: DataFrame, k: int) -> DataFrame:
    num_partitions = get_shuffle_partitions(texts.sparkSession)
    text_bytes = texts.agg(F.sum(length("text"))).first()[0] or 1
    num_buckets = num_partitions * math.ceil(
        text_bytes / TEXT_BYTES_PER_BUCKET / num_partitions
    )
    builder = _GraphBuilder(k, num_buckets, FINGERPRINT_BYTES, MAX_SEGMENT_EDGES)

    def partition_by_bucket(df: DataFrame) -> DataFrame:
        return df.repartitionById(num_partitions, "bucket").sortWithinPartitions(
            "bucket"
        )

    def build_packed_schema(column_names: tuple[str, ...]) -> str:
        return ", ".join(["bucket int", *(f"{name} binary" for name in column_names)])

    edges = map_batches(texts, builder.edges, build_packed_schema(_EDGE_COLUMNS))
    steps = map_batches(
        partition_by_bucket(edges),
        builder.repeats,
        build_packed_schema(_STEP_DTYPE.names),
    )
    schema = "doc_id long, start int, source_id long, source_start int, colour long, edges int"
    return map_batches(partition_by_bucket(steps), builder.stretches, schema)


class _GraphBuilder(NamedTuple):
    """The three executor-side passes and the size parameters they share."""

    k: int
    buckets: int
    fingerprint_bytes: int
    stretch_edges: int

    def edges(self, batches: Batches) -> Batches:
        """Deduplicate the edges of each batch and assign them to buckets.

        Repeats within a batch form a small subgraph that is compacted map-side, so a bucket
        receives even the most frequent edge only once per batch.
        """
        for batch in split_by_text_size(batches, _BATCH_BYTES):
            batch = batch.sort_by("doc_id")
            words = Words.of(batch["text"], WHITESPACE_TABLE)
            edge_counts = np.maximum(words.counts - self.k + 1, 0)
            doc_id = batch["doc_id"].to_numpy()[sizes_to_parent_indices(edge_counts)]
            start = concat_ranges(np.zeros_like(edge_counts), edge_counts).astype(
                np.int32
            )
            hashes = window_hashes(words.hashes(), self.k)[
                concat_ranges(words.bounds[:-1], edge_counts)
            ]

            repeat_idx, first_idx = _find_repeated_hashes(hashes)
            is_equal = hashes[repeat_idx] == hashes[first_idx]
            repeat_idx, first_idx = repeat_idx[is_equal], first_idx[is_equal]
            steps = _compact_steps(
                _build_coloured_steps(doc_id, start, repeat_idx, first_idx)
            )
            yield _pack_by_bucket(self._stretch(steps), {"steps": steps}, _EDGE_COLUMNS)

            doc_id, start, hashes = (
                np.delete(column, repeat_idx) for column in (doc_id, start, hashes)
            )
            fingerprints = hashes.view(np.uint8).reshape(-1, 8)[
                :, : self.fingerprint_bytes
            ]
            distinct_edges = {"doc_id": doc_id, "start": start, "prints": fingerprints}
            yield _pack_by_bucket(self._bucket(hashes), distinct_edges, _EDGE_COLUMNS)

    def repeats(self, batches: Batches) -> Batches:
        """Resolve each edge's source and colour, and bucket its repeat occurrences by segment."""
        for bucket in _iter_buckets(batches):
            doc_id, start = (
                from_binary_array(bucket[name], _STEP_DTYPE[name])
                for name in ("doc_id", "start")
            )
            fingerprints = from_binary_array(
                bucket["prints"], f"S{self.fingerprint_bytes}"
            ).astype("S8")
            # A document's edges arrive contiguous and in order, so a stable sort by id is enough.
            order = np.argsort(doc_id, kind="stable")
            repeat_idx, first_idx = _find_repeated_hashes(
                mix64(fingerprints.view(np.uint64)[order])
            )
            cross_batch_steps = _build_coloured_steps(
                doc_id, start, order[repeat_idx], order[first_idx]
            )
            steps = np.concatenate(
                [cross_batch_steps, from_binary_array(bucket["steps"], _STEP_DTYPE)]
            )
            yield _pack_by_bucket(
                self._stretch(steps), _steps_to_columns(steps), _STEP_DTYPE.names
            )

    def stretches(self, batches: Batches) -> Batches:
        for bucket in _iter_buckets(batches):
            steps = _build_step_array(
                *(
                    from_binary_array(bucket[name], _STEP_DTYPE[name])
                    for name in _STEP_DTYPE.names
                )
            )
            # All walks must be split at the same nodes, even if adjacent segments share a bucket.
            yield pa.record_batch(
                _steps_to_columns(_compact_steps(steps, self.stretch_edges))
            )

    def _bucket(self, keys: np.ndarray) -> np.ndarray:
        bucket_ids = (mix64(keys) >> 32) * np.uint64(self.buckets) >> 32
        return bucket_ids.astype(np.min_scalar_type(self.buckets))

    def _stretch(self, steps: np.ndarray) -> np.ndarray:
        """Bucket steps by document and segment, to avoid skew from widely shared passages."""
        return self._bucket(
            _hash_pair(steps["doc_id"], steps["source_start"] // self.stretch_edges)
        )


def _find_repeated_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the ascending indices of repeated hashes and the index of each first occurrence.

    Only the high bits are compared. The low bits are replaced with the index, because sorting
    values is much faster than an argsort.
    """
    index_bits = len(hashes).bit_length()
    keys = np.sort(
        hashes >> index_bits << index_bits | np.arange(len(hashes), dtype=np.uint64)
    )
    indices = (keys & (2**index_bits - 1)).view(np.int64)
    is_group_start = run_start_mask(keys >> index_bits)
    repeat_pos = np.flatnonzero(~is_group_start)
    first_pos = np.maximum.accumulate(
        np.where(is_group_start[repeat_pos - 1], repeat_pos - 1, 0)
    )
    return np.divmod(
        np.sort(indices[repeat_pos] << index_bits | indices[first_pos]), 2**index_bits
    )


def _build_coloured_steps(
    doc_id: np.ndarray, start: np.ndarray, repeat_idx: np.ndarray, first_idx: np.ndarray
) -> np.ndarray:
    """Build a single-edge step for each occurrence in `repeat_idx`, with source `first_idx`."""
    # A walk is identified by its document and its offset from the source position.
    walk_hashes = mix64(
        _hash_pair(doc_id[repeat_idx], start[repeat_idx] - start[first_idx])
    )
    edge_colours = np.zeros(len(start), np.uint64)
    np.add.at(edge_colours, first_idx, walk_hashes)
    colour = edge_colours[first_idx].view(np.int64)
    return _build_step_array(
        doc_id[repeat_idx],
        start[repeat_idx],
        doc_id[first_idx],
        start[first_idx],
        colour,
        1,
    )


def _compact_steps(steps: np.ndarray, max_segment_edges: int = 2**31 - 1) -> np.ndarray:
    """Merge consecutive steps of a walk that are contiguous in the source and share a colour."""
    steps = steps[np.lexsort((steps["start"], steps["doc_id"]))]
    edge_offsets = np.cumsum(steps["edges"]) - steps["edges"]
    walk_key = steps["doc_id"], steps["start"] - edge_offsets
    source_key = steps["source_id"], steps["source_start"] - edge_offsets
    segment_ids = steps["source_start"] // max_segment_edges
    run_starts = np.flatnonzero(
        run_start_mask(*walk_key, *source_key, steps["colour"], segment_ids)
    )
    merged = steps[run_starts]
    merged["edges"] = np.add.reduceat(steps["edges"], run_starts)
    return merged


def _hash_pair(doc_id: np.ndarray, value: np.ndarray) -> np.ndarray:
    return mix64(doc_id.astype(np.uint64) + GOLDEN_RATIO_64) + value.astype(np.uint64)


def _build_step_array(*columns: np.ndarray | int) -> np.ndarray:
    steps = np.empty(len(columns[0]), _STEP_DTYPE)
    for name, column in zip(_STEP_DTYPE.names, columns):
        steps[name] = column
    return steps


def _steps_to_columns(steps: np.ndarray) -> dict[str, np.ndarray]:
    return {name: steps[name].copy() for name in _STEP_DTYPE.names}


def _pack_by_bucket(
    bucket_ids: np.ndarray,
    columns: dict[str, np.ndarray],
    column_names: tuple[str, ...],
) -> pa.RecordBatch:
    """Pack `columns` into one row per bucket, leaving the rest of `column_names` empty."""
    order = np.argsort(bucket_ids, kind="stable")
    bucket_ids = bucket_ids[order]
    bucket_starts = np.flatnonzero(run_start_mask(bucket_ids))
    offsets = np.append(bucket_starts, len(order))
    blobs = dict.fromkeys(column_names, pa.repeat(b"", len(bucket_starts)))
    for name, values in columns.items():
        blobs[name] = to_binary_array(values.take(order, axis=0), offsets)
    return pa.record_batch(
        {"bucket": bucket_ids[bucket_starts].astype(np.int32), **blobs}
    )


def _iter_buckets(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, "bucket"):
        for bucket_slice in find_run_slices(batch["bucket"].to_numpy()):
            yield batch[bucket_slice]
