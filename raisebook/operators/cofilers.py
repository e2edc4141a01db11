"""The co-filer graph. Two issuers are partners (neighbours) if a search hit lists both.

A short co-filer list is exploded into pairs, which adds a bounded number of rows per listed issuer.
A long list is never exploded into pairs. Its issuers are grouped into *circles*: equivalence classes
of issuers that appear on the same set of long lists. A circle takes the total of its largest list,
and is paired only with the additional circles on its other lists. Both code paths are exact, and
each partnership is counted by exactly one of them.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_size,
    bit_xor,
    coalesce,
    col,
    explode,
    lit,
    max_by,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from raisebook.functions.text import issuer_id, pad_issuer_id
from raisebook.scaling.components import with_component_totals
from raisebook.scaling.joins import SALT_COLUMN, Lanes, grid_join, lookup_join
from raisebook.workspace import checkpoint_rows, staged

MAX_SHORT_LIST_LENGTH = 100

_ITERATIONS_PER_CHECKPOINT = 5


@dataclass(frozen=True)
class _Circles:
    """A compressed representation of which issuers share a long list.

    `members` maps each `node` to its `circle` and that circle's primary (largest) list, `home`.
    `seats` maps each list to its circles. `overlaps` pairs each circle with the circles that share
    one of its secondary lists but are not on its primary list.
    """

    members: DataFrame
    seats: DataFrame
    overlaps: DataFrame
    lanes: Lanes

    @classmethod
    def of(cls, long_lists: DataFrame) -> "_Circles":
        # Two 64-bit hashes form a 128-bit list ID; the XOR of list IDs identifies a set of lists.
        hash_parts = ("high", "low")
        list_id = struct(
            *[xxhash64(lit(part), "roster").alias(part) for part in hash_parts]
        )
        list_nodes = long_lists.withColumn("list", list_id).selectExpr(
            "list", "explode(roster) AS node"
        )
        circle_id = struct(
            *[bit_xor(f"list.{part}").alias(part) for part in hash_parts]
        )
        circles = staged(
            list_nodes.groupBy("node").agg(circle_id.alias("circle")), "cofiler-circles"
        )
        list_circles = lookup_join(
            list_nodes, circles, ["node"], spread_by="list"
        ).select("list", "circle")
        list_circles = staged(list_circles.distinct(), "cofiler-seats")

        with_sizes = lookup_join(
            list_circles,
            list_circles.groupBy("list").count(),
            ["list"],
            spread_by="circle",
        )
        largest_list = max_by("list", struct("count", "list"))
        primary_lists = staged(
            with_sizes.groupBy("circle").agg(largest_list.alias("home")),
            "cofiler-homes",
        )
        secondary_lists = lookup_join(
            list_circles, primary_lists, ["circle"], spread_by="list"
        ).filter("list <> home")
        secondary_lists = staged(secondary_lists, "cofiler-visits")
        other_circles = list_circles.toDF("list", "other_circle")
        circle_pairs = grid_join(
            secondary_lists,
            other_circles,
            ["list"],
            left_id="circle",
            right_id="other_circle",
        )
        circle_pairs = staged(
            circle_pairs.select("circle", "home", "other_circle").distinct(),
            "cofiler-meetings",
        )
        overlaps = _anti_join(
            circle_pairs, list_circles.toDF("home", "other_circle"), spread_by="circle"
        )

        members = lookup_join(circles, primary_lists, ["circle"], spread_by="node")
        members = staged(members, "cofiler-members")
        salting = Lanes.of(members, ["circle"]).precomputed()
        return cls(
            members,
            list_circles,
            staged(overlaps.drop("home"), "cofiler-overlaps"),
            salting,
        )

    def not_covering(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs whose two issuers share no long list."""
        neighbour_circles = self.members.selectExpr(
            "node AS neighbour", "circle AS other_circle"
        )
        with_circles = checkpoint_rows(
            lookup_join(pairs, self.members, ["node"], spread_by="neighbour")
        )
        with_circles = checkpoint_rows(
            lookup_join(
                with_circles, neighbour_circles, ["neighbour"], spread_by="node"
            )
        )
        outside_primary = _anti_join(
            with_circles, self.seats.toDF("home", "other_circle"), spread_by="node"
        )
        uncovered = _anti_join(
            checkpoint_rows(outside_primary), self.overlaps, spread_by="node"
        )
        return uncovered.select(*pairs.columns)

    def sums_over_partners(self, values: DataFrame, value_cols: list[str]) -> DataFrame:
        """Sum values over each member's primary list and overlapping circles, excluding its own."""
        sums = [F.sum(name).alias(name) for name in value_cols]
        member_values = self.members.join(values, "node")
        circle_totals = staged(
            member_values.groupBy("circle", "home").agg(*sums), "cofiler-totals"
        )
        other_totals = circle_totals.selectExpr("circle AS other_circle", *value_cols)
        list_circles = self.seats.toDF("home", "other_circle")
        list_totals = lookup_join(
            list_circles, other_totals, ["other_circle"], spread_by="home"
        )
        list_totals = list_totals.groupBy("home").agg(*sums)
        primary_totals = lookup_join(
            circle_totals.drop(*value_cols), list_totals, ["home"], spread_by="circle"
        )
        overlap_totals = lookup_join(
            self.overlaps, other_totals, ["other_circle"], spread_by="circle"
        )
        neighbourhood_totals = (
            primary_totals.unionByName(overlap_totals, allowMissingColumns=True)
            .groupBy("circle")
            .agg(struct(*sums).alias("reach"))
        )
        return (
            self.lanes.deal(member_values, spread_by="node")
            .join(self.lanes.copy(neighbourhood_totals), [SALT_COLUMN, "circle"])
            .select(
                "node",
                *[(col("reach")[name] - col(name)).alias(name) for name in value_cols],
            )
        )


@dataclass(frozen=True)
class CofilerNetwork:
    """The graph of issuer partnerships, with edges deduplicated across search hits."""

    rosters: DataFrame
    pairs: DataFrame
    lanes: Lanes
    circles: _Circles | None

    @classmethod
    def of(
        cls, hits: DataFrame, longest_short_list: int = MAX_SHORT_LIST_LENGTH
    ) -> "CofilerNetwork":
        ids = transform("ciks", lambda cik: issuer_id(cik).cast("long"))
        cofiler_ids = sort_array(array_distinct(array_compact(ids)))
        cofiler_lists = checkpoint_rows(
            hits.select(cofiler_ids.alias("roster")).distinct()
        )

        is_long = array_size("roster") > longest_short_list
        pairs = (
            cofiler_lists.filter(~is_long)
            .select(explode("roster").alias("node"), "roster")
            .select("node", explode("roster").alias("neighbour"))
            .filter("node <> neighbour")
            .distinct()
        )
        circles = (
            None
            if cofiler_lists.filter(is_long).isEmpty()
            else _Circles.of(cofiler_lists.filter(is_long))
        )
        pairs = staged(
            circles.not_covering(pairs) if circles else pairs, "cofiler-pairs"
        )
        salting = Lanes.of(pairs, ["neighbour"]).precomputed()
        return cls(
            cofiler_lists, salting.deal(pairs, spread_by="node"), salting, circles
        )

    def families(self) -> DataFrame:
        """Return each issuer's family: its connected component in the co-filer graph.

        An edge from every issuer on a list to the first one is enough to connect them.
        """
        edges = self.rosters.selectExpr(
            "explode(roster) AS node", "get(roster, 0) AS neighbour"
        )
        issuers = self._issuers().withColumn("weight", lit(1))
        return (
            with_component_totals(issuers, edges)
            .join(self._partner_counts(), "node", "left")
            .select(
                pad_issuer_id(col("node")).alias("issuer_id"),
                pad_issuer_id(col("smallest_node")).alias("family_id"),
                col("node_count").alias("family_size"),
                coalesce("partner_count", lit(0)).alias("partner_count"),
            )
        )

    def influence(self, iterations: int = 20, damping: float = 0.85) -> DataFrame:
        """Compute PageRank for the issuers that have at least one partner."""
        degrees = checkpoint_rows(self._partner_counts())
        uniform_score = 1 / max(degrees.count(), 1)
        updated_score = col("gift") * damping + (1 - damping) * uniform_score

        scores = degrees.withColumn("influence", lit(uniform_score))
        for iteration in range(1, iterations + 1):
            # Recounting partners in the same aggregation is cheaper than joining the degrees back.
            contributions = scores.selectExpr(
                "node", "influence / partner_count AS gift", "1 AS partner_count"
            )
            scores = self._sums_over_partners(contributions).withColumn(
                "influence", updated_score
            )
            if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
                scores = checkpoint_rows(scores)
        padded_id = pad_issuer_id(col("node")).alias("issuer_id")
        return scores.select(padded_id, "partner_count", "influence")

    def _issuers(self) -> DataFrame:
        return self.rosters.select(explode("roster").alias("node")).distinct()

    def _partner_counts(self) -> DataFrame:
        return self._sums_over_partners(
            self._issuers().withColumn("partner_count", lit(1))
        )

    def _sums_over_partners(self, values: DataFrame) -> DataFrame:
        """For each `node` with partners, sum every other column of `values` over those partners."""
        value_cols = [name for name in values.columns if name != "node"]
        if self.circles:
            # Both code paths read the values; without staging, each iteration would triple the plan.
            values = staged(values, "cofiler-values")
        neighbour_values = self.lanes.copy(
            values.withColumnRenamed("node", "neighbour")
        )
        messages = self.pairs.join(neighbour_values, [SALT_COLUMN, "neighbour"]).select(
            "node", *value_cols
        )
        if self.circles:
            messages = messages.unionByName(
                self.circles.sums_over_partners(values, value_cols)
            )
        return messages.groupBy("node").agg(
            *[F.sum(name).alias(name) for name in value_cols]
        )


def _anti_join(df: DataFrame, excluded_keys: DataFrame, spread_by: str) -> DataFrame:
    return lookup_join(
        df, excluded_keys, excluded_keys.columns, spread_by=spread_by, how="left_anti"
    )
