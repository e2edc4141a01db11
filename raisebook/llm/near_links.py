"""Verification of near-duplicate links within candidate groups, using tiles of bounded size.

Document pairs are never materialized as rows. Each group is split into blocks, and each pair of
blocks that needs comparing forms a tile. A task emits only links that merge two components of a tile.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from raisebook.llm.batches import (
    Batches,
    sizes_to_offsets,
    split_by_text_size,
    rebatch_by_group,
    from_binary_array,
    map_batches,
    concat_ranges,
    find_run_slices,
)
from raisebook.llm.corpus import ScratchDir, join_lookup
from raisebook.llm.hyperminhash import HyperMinHash, ShingleSets

# Target shingles per block. Each document adds a fixed overhead, which bounds the rows per block.
BLOCK_SHINGLES = 200_000
_SHINGLES_PER_ROW = 1_500

# Skip verifying a pair if its estimate is more than this many standard errors below the threshold.
_STANDARD_ERRORS = 5


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their shingle sets have a Jaccard similarity of at least `percent`."""

    percent: int = 75
    shingle_words: int = 5
    sketch: HyperMinHash = HyperMinHash()


def verify_candidate_links(
    groups: DataFrame,
    candidates: DataFrame,
    config: SimilarityConfig,
    scratch: ScratchDir,
) -> DataFrame:
    """Return verified links (`node`, `neighbour`) between components of documents in the same group.

    `groups` has `group`, `doc_id`, `n_shingles`, `component` and `is_probe`. Probes are compared
    with their entire group, other rows only with probes. `candidates` has `registers` and `text`.
    """

    def verify_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_group(split_by_text_size(batches), "tile"):
            shingle_sets = ShingleSets.of(batch["text"], config.shingle_words)
            registers = from_binary_array(batch["registers"], np.uint16).reshape(
                batch.num_rows, -1
            )
            components, is_left, is_right = (
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("component", "asks", "answers")
            )
            links = [
                link
                for tile_rows in find_run_slices(batch["tile"].to_numpy())
                for link in _Tile(
                    shingle_sets.part(tile_rows), registers[tile_rows], config
                ).links(components[tile_rows], is_left[tile_rows], is_right[tile_rows])
            ]
            node, neighbour = np.array(links, np.int64).reshape(-1, 2).T
            yield pa.record_batch({"node": node, "neighbour": neighbour})

    tiles = _assign_tiles(groups, scratch).join(
        candidates.select("doc_id", "registers", "text"), "doc_id"
    )
    # Tile sizes are skewed, and range partitioning balances them better than hash partitioning.
    partitioned = tiles.repartitionByRange("tile").sortWithinPartitions(
        "tile", "doc_id"
    )
    return scratch.store(
        map_batches(partitioned, verify_batches, "node long, neighbour long"), "links"
    )


def _assign_tiles(groups: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return one row for each tile a document belongs to. Probe blocks are numbered first."""
    is_probe = col("is_probe")
    weight = col("n_shingles") + _SHINGLES_PER_ROW
    block_counts = groups.groupBy("group").agg(
        count_if(is_probe).alias("probes"),
        *[
            ceil(F.sum(when(condition, weight).otherwise(0)) / BLOCK_SHINGLES).alias(
                name
            )
            for condition, name in (
                (is_probe, "probe_blocks"),
                (~is_probe, "other_blocks"),
            )
        ],
    )
    block_counts = scratch.store(block_counts.filter("probes > 0"), "blocks")
    probe_blocks = col("probe_blocks")
    other_blocks = col("other_blocks")
    doc_hash = xxhash64("doc_id")
    block = when(is_probe, pmod(doc_hash, probe_blocks))
    block = block.otherwise(probe_blocks + pmod(doc_hash, other_blocks))
    num_partner_blocks = probe_blocks + when(is_probe, other_blocks).otherwise(0)
    tile = xxhash64("group", least("block", "partner"), greatest("block", "partner"))
    return (
        join_lookup(groups, block_counts, ["group"], spread_by="doc_id")
        .withColumn("block", block)
        .withColumn("partner", explode(sequence(lit(0), num_partner_blocks - 1)))
        .filter("block <> partner OR probes > 1")
        .select(
            tile.alias("tile"),
            "doc_id",
            "component",
            expr("block <= partner").alias("asks"),
            expr("block >= partner").alias("answers"),
        )
    )


@dataclass(frozen=True)
class _Tile:
    sets: ShingleSets
    registers: np.ndarray
    similarity: SimilarityConfig

    def links(
        self, components: np.ndarray, is_left: np.ndarray, is_right: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield a spanning forest of the links between the tile's left-side and right-side rows."""
        components, is_right = components.copy(), is_right.copy()
        for row in np.flatnonzero(is_left):
            is_right[row] = False
            candidates = np.flatnonzero(is_right & (components != components[row]))
            if len(candidates) and len(candidates := self._likely(row, candidates)):
                matched_components = np.unique(
                    components[self._linked(row, candidates)]
                )
                yield from (
                    (components[row], component) for component in matched_components
                )
                components[np.isin(components, matched_components)] = components[row]

    def _likely(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return the `candidates` that the sketch similarity estimate does not rule out."""
        sizes = self.sets.sizes
        threshold = self.similarity.percent / 100
        estimate, num_buckets = self.similarity.sketch.estimate(
            self.registers[row],
            self.registers[candidates],
            sizes[row],
            sizes[candidates],
        )
        standard_error = np.sqrt(threshold * (1 - threshold) / num_buckets)
        return candidates[estimate >= threshold - _STANDARD_ERRORS * standard_error]

    def _linked(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return the `candidates` whose exact Jaccard similarity meets the threshold."""
        shingles, offsets, sizes = *self.sets, self.sets.sizes
        row_shingles = shingles[offsets[row] : offsets[row + 1]]
        candidate_shingles = shingles[
            concat_ranges(offsets[candidates], sizes[candidates])
        ]
        is_shared = (
            row_shingles.take(
                np.searchsorted(row_shingles, candidate_shingles), mode="clip"
            )
            == candidate_shingles
        )
        intersection_sizes = np.add.reduceat(
            is_shared, sizes_to_offsets(sizes[candidates])[:-1]
        )
        union_sizes = sizes[row] + sizes[candidates] - intersection_sizes
        return candidates[
            100 * intersection_sizes >= self.similarity.percent * union_sizes
        ]
