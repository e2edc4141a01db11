"""Connected components by iterative graph contraction.

Each node is labelled with the minimum hash within a few hops. Nodes that share a label are merged,
and the process repeats on the contracted graph. Hashing makes the graph shrink by a constant
factor regardless of id order, so even a long chain needs only a logarithmic number of levels
(Lacki, Mirrokni and Wlodarczyk, "Connected Components at Scale via Local Contractions", 2018).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, least, lit, xxhash64

from raisebook.scaling.joins import lookup_join, size_fits_broadcast
from raisebook.workspace import checkpoint_rows, staged

HOPS_PER_LEVEL = 4


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Assign a `component` to each node in an undirected edge list (`node`, `neighbour`; longs).

    Component ids are arbitrary but deterministic. Self-loops are ignored.
    """
    reversed_edges = input_edges.select(
        col("neighbour").alias("node"), col("node").alias("neighbour")
    )
    edges = _materialise_edges(
        input_edges.select("node", "neighbour").unionByName(reversed_edges)
    )

    levels = []
    while edge_count := edges.count():
        # Edges are stored in both directions, so the edge count is an upper bound on the node count.
        broadcast_labels = size_fits_broadcast(edge_count, columns=2)
        labels = staged(
            _propagate_min_labels(edges, len(levels), broadcast_labels),
            "component-labels",
        )
        levels.append((labels, broadcast_labels))
        edges = _materialise_edges(_contract_edges(edges, labels, broadcast_labels))

    components = edges.select("node", col("node").alias("component"))
    broadcast_components = True
    for level, (labels, broadcast_labels) in reversed(list(enumerate(levels))):
        # Rehash components that converged at this level once per later level to keep ids unique.
        converged_id = col("label")
        for later_level in range(level + 1, len(levels)):
            converged_id = _hash_node(converged_id, later_level)
        components = lookup_join(
            labels,
            components.withColumnRenamed("node", "label"),
            ["label"],
            spread_by="node",
            lookup_is_small=broadcast_components,
        ).select("node", coalesce("component", converged_id).alias("component"))
        broadcast_components = broadcast_labels
    return components


def _hash_node(node: Column, level: int) -> Column:
    """Hash a node id. The hash is collision-free on longs, so it can be the merged node's id."""
    return xxhash64(lit(level), node)


def _materialise_edges(edges: DataFrame) -> DataFrame:
    return staged(edges.filter("node <> neighbour").distinct(), "component-edges")


def _with_neighbour_label(
    edges: DataFrame, labels: DataFrame, broadcast_labels: bool
) -> DataFrame:
    neighbour_labels = labels.withColumnRenamed("node", "neighbour")
    return lookup_join(
        edges,
        neighbour_labels,
        ["neighbour"],
        spread_by="node",
        how="inner",
        lookup_is_small=broadcast_labels,
    )


def _propagate_min_labels(
    edges: DataFrame, level: int, broadcast_labels: bool
) -> DataFrame:
    min_hash = least(
        _hash_node(col("node"), level), _hash_node(col("neighbour"), level)
    )
    labels = edges.groupBy("node").agg(F.min(min_hash).alias("label"))
    for _ in range(HOPS_PER_LEVEL - 1):
        labelled_edges = _with_neighbour_label(edges, labels, broadcast_labels)
        labels = labelled_edges.groupBy("node").agg(F.min("label").alias("label"))
    return labels


def _contract_edges(
    edges: DataFrame, labels: DataFrame, broadcast_labels: bool
) -> DataFrame:
    labelled_edges = _with_neighbour_label(
        edges, labels, broadcast_labels
    ).withColumnRenamed("label", "far_label")
    return lookup_join(
        labelled_edges,
        labels,
        ["node"],
        spread_by="neighbour",
        how="inner",
        lookup_is_small=broadcast_labels,
    ).select(col("label").alias("node"), col("far_label").alias("neighbour"))


def with_component_totals(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the `smallest_node`, `node_count` and `total_weight` of each node's component.

    `nodes` has one row per `node`, with its `weight`. An isolated node forms its own component.
    """
    node_components = checkpoint_rows(
        nodes.join(connected_components(edges), "node", "left")
    )
    connected_nodes = node_components.filter("component IS NOT NULL")
    totals = connected_nodes.groupBy("component").agg(
        F.min("node").alias("smallest_node"),
        count("*").alias("node_count"),
        F.sum("weight").alias("total_weight"),
    )
    isolated_nodes = node_components.filter("component IS NULL").withColumns(
        {
            "smallest_node": col("node"),
            "node_count": lit(1),
            "total_weight": col("weight"),
        }
    )
    return lookup_join(
        connected_nodes, totals, ["component"], spread_by="node"
    ).unionByName(isolated_nodes)
