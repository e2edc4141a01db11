"""Near-duplicate detection with HyperMinHash sketches.

1. Compute one sketch per document. Documents with identical shingle sets share one representative.
2. Assign sketches that match on a band of registers to the same LSH bucket.
3. Compare the members of each bucket with its most central member, the pivot. This linear step
   connects nearly all documents in any large cluster of duplicates.
4. Compare members outside their pivot's component with every other member of the bucket, unless
   their shared shingle count proves that they cannot match any of them.

This covers every pair that shares a bucket without capping bucket sizes. Each comparison first
estimates the similarity from the sketches, then verifies it against the full shingle sets.
"""

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    min_by,
    struct,
)

from raisebook.llm.batches import (
    Batches,
    to_binary_array,
    to_list_array,
    split_by_text_size,
    map_batches,
)
from raisebook.llm.corpus import (
    ScratchDir,
    select_id_and_text,
    deduplicate_by_key,
    join_lookup,
    scratch_space,
)
from raisebook.llm.hyperminhash import ShingleSets
from raisebook.llm.near_links import SimilarityConfig, verify_candidate_links
from raisebook.scaling.components import connected_components
from raisebook.scaling.joins import broadcast_if_small, lookup_join
from raisebook.workspace import staged


def near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per document with `doc_id`, `n_shingles`, `component_id` and `kept`.

    `component_id` is the smallest id in the connected component, and that document is `kept`.
    Words are split on ASCII whitespace. A text that is null or has no words never matches, not even
    another such text. Rows with a null id are dropped and the rest are deduplicated by id.
    """
    texts = deduplicate_by_key(select_id_and_text(documents))
    with scratch_space(documents.sparkSession, "near-duplicates") as scratch:
        sketches = scratch.store(_compute_sketches(texts, config), "sketches")
        duplicates = _find_identical_shingle_sets(sketches, scratch)
        unique_sketches = sketches.join(
            broadcast_if_small(duplicates.select("doc_id")), "doc_id", "left_anti"
        )
        candidate_groups = _build_candidate_groups(
            unique_sketches.filter("n_shingles > 0"), scratch
        )
        candidate_ids = broadcast_if_small(candidate_groups.select("doc_id"))
        candidates = texts.join(candidate_ids, "doc_id", "left_semi").join(
            sketches.select("doc_id", "registers"), "doc_id"
        )
        candidates = scratch.store(candidates, "candidates")
        component_mappings = _find_connected_components(
            candidate_groups, candidates, config, scratch
        )

        result = sketches.select("doc_id", "n_shingles").join(
            duplicates, "doc_id", "left"
        )
        result = result.withColumn("component_id", coalesce("original", "doc_id")).drop(
            "original"
        )
        result = _apply_id_mappings(result, "component_id", component_mappings)
        is_representative = col("doc_id") == col("component_id")
        return staged(result.withColumn("kept", is_representative), "near-duplicates")


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    sketch = config.sketch

    def sketch_batches(batches: Batches) -> Batches:
        for batch in split_by_text_size(batches):
            shingle_sets = ShingleSets.of(batch["text"], config.shingle_words)
            registers = sketch.registers(shingle_sets)
            row_offsets = np.arange(batch.num_rows + 1)
            shingles_per_doc = np.split(shingle_sets.members, shingle_sets.bounds[1:-1])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": shingle_sets.sizes,
                    "digest": [
                        hashlib.sha256(shingles).digest()
                        for shingles in shingles_per_doc
                    ],
                    "registers": to_binary_array(registers, row_offsets),
                    "buckets": to_list_array(
                        sketch.band_keys(registers).ravel(), row_offsets * sketch.bands
                    ),
                }
            )

    schema = "doc_id long, n_shingles long, digest binary, registers binary, buckets array<long>"
    return map_batches(texts, sketch_batches, schema)


def _find_identical_shingle_sets(sketches: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Map each document with a duplicate shingle set to `original`, the smallest id with that set."""
    digests = sketches.filter("n_shingles > 0").select("doc_id", "digest")
    groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("original"), count("*").alias("n")
    )
    members = lookup_join(
        digests, groups.filter("n > 1"), ["digest"], spread_by="doc_id"
    )
    return scratch.store(
        members.filter("doc_id <> original").select("doc_id", "original"), "copies"
    )


def _build_candidate_groups(sketches: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return the members (`doc_id`, `n_shingles`) of each `pivot`'s buckets, including the pivot.

    Centrality is the total size of a document's shared buckets, so it favors widely copied texts.
    """
    doc_buckets = sketches.select(
        "doc_id", "n_shingles", explode("buckets").alias("bucket")
    )
    shared_buckets = doc_buckets.groupBy("bucket").count().filter("count > 1")
    members = lookup_join(
        doc_buckets, shared_buckets, ["bucket"], spread_by="doc_id", how="inner"
    )
    centrality = F.sum("count").over(Window.partitionBy("doc_id"))
    members = scratch.store(members.withColumn("centrality", centrality), "members")
    pivot = min_by("doc_id", struct(-col("centrality"), "doc_id"))
    pivots = members.groupBy("bucket").agg(pivot.alias("pivot"))
    with_pivots = lookup_join(members, pivots, ["bucket"], spread_by="doc_id")
    return scratch.store(
        with_pivots.select("pivot", "doc_id", "n_shingles").distinct(), "stars"
    )


def _find_connected_components(
    candidate_groups: DataFrame,
    candidates: DataFrame,
    config: SimilarityConfig,
    scratch: ScratchDir,
) -> list[DataFrame]:
    """Return mappings to apply in order, each from a `node` to the smallest id in its component."""
    pivot_groups = candidate_groups.selectExpr(
        "*", "pivot AS group", "doc_id AS component", "doc_id = pivot AS is_probe"
    )
    links = verify_candidate_links(pivot_groups, candidates, config, scratch)
    first_mapping = _find_min_reachable_ids(links, scratch)

    groups = _apply_id_mappings(
        _apply_id_mappings(pivot_groups, "group", [first_mapping]),
        "component",
        [first_mapping],
    )
    groups = scratch.store(groups.drop("pivot", "is_probe").distinct(), "groups")
    unresolved_groups = _flag_unmatched_as_probes(groups, candidates, config, scratch)
    links = verify_candidate_links(unresolved_groups, candidates, config, scratch)
    return [first_mapping, _find_min_reachable_ids(links, scratch)]


def _flag_unmatched_as_probes(
    groups: DataFrame,
    candidates: DataFrame,
    config: SimilarityConfig,
    scratch: ScratchDir,
) -> DataFrame:
    """Flag members outside their pivot's component that could still match within the group.

    An unmatched document's overlap with any candidate is bounded by the number of its shingles that
    occur in other components. This prunes the many documents that only share a frequent passage.
    """
    is_unmatched = col("component") != col("group")
    group_stats = groups.groupBy("group").agg(
        F.min("n_shingles").alias("smallest"),
        ((count("*") > 2) & bool_or(is_unmatched)).alias("is_open"),
    )
    unresolved_groups = scratch.store(group_stats.filter("is_open"), "open-groups")
    members = scratch.store(
        join_lookup(groups, unresolved_groups, ["group"], spread_by="doc_id"), "open"
    )
    member_docs = members.groupBy("doc_id", "component").agg(
        bool_or(is_unmatched).alias("is_stray")
    )
    shared_counts = _count_shared_shingles(
        candidates.join(member_docs, "doc_id"), config, scratch
    )

    min_union_size = col("n_shingles") + greatest(
        col("smallest") - col("shared"), lit(0)
    )
    can_match = 100 * col("shared") >= config.percent * min_union_size
    is_probe = coalesce(is_unmatched & can_match, lit(False))
    flagged = members.join(shared_counts, "doc_id", "left").withColumn(
        "is_probe", is_probe
    )
    return scratch.store(flagged, "probes")


def _count_shared_shingles(
    documents: DataFrame, config: SimilarityConfig, scratch: ScratchDir
) -> DataFrame:
    """Count, for each unmatched document, the shingles `shared` with another component."""

    def extract_shingles(batches: Batches) -> Batches:
        for batch in split_by_text_size(batches):
            shingle_sets = ShingleSets.of(batch["text"], config.shingle_words)
            shingles = to_list_array(
                shingle_sets.members.view(np.int64), shingle_sets.bounds
            )
            yield batch.drop_columns("text").append_column("shingles", shingles)

    schema = "doc_id long, component long, is_stray boolean, shingles array<long>"
    texts = documents.select("doc_id", "component", "is_stray", "text")
    shingles = scratch.store(
        map_batches(texts, extract_shingles, schema), "shingles"
    ).select("doc_id", "component", "is_stray", explode("shingles").alias("shingle"))
    is_cross_component = (F.min("component") < F.max("component")).alias("crosses")
    cross_component = (
        shingles.groupBy("shingle")
        .agg(is_cross_component)
        .filter("crosses")
        .select("shingle")
    )
    unmatched_doc_shingles = shingles.filter("is_stray")
    shared = lookup_join(
        unmatched_doc_shingles,
        cross_component,
        ["shingle"],
        spread_by="doc_id",
        how="inner",
    )
    return shared.groupBy("doc_id").agg(count("*").alias("shared"))


def _find_min_reachable_ids(links: DataFrame, scratch: ScratchDir) -> DataFrame:
    components = scratch.store(connected_components(links), "components")
    min_ids = scratch.store(
        components.groupBy("component").agg(F.min("node").alias("smallest")), "names"
    )
    with_min_ids = join_lookup(components, min_ids, ["component"], spread_by="node")
    return scratch.store(with_min_ids.select("node", "smallest"), "smallest")


def _apply_id_mappings(
    df: DataFrame, column: str, mappings: list[DataFrame]
) -> DataFrame:
    for mapping in mappings:
        lookup = mapping.withColumnRenamed("node", column)
        joined = join_lookup(df, lookup, [column], spread_by="doc_id", how="left")
        df = joined.withColumn(column, coalesce("smallest", column)).drop("smallest")
    return df
