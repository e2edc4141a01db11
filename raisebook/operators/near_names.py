"""Find all pairs of name keys within edit distance 2 without a full cross join.

If the shorter key of such a pair is split into three segments, two edits leave at least one
segment unchanged, within one character of a known position (Li, Deng, Wang and Feng, "Pass-Join",
2011). Keys are therefore assigned to blocks (*cells*), one per segment, and compared only within
a cell.

Common substrings in names would cause severe skew, so oversized cells are split recursively: the
shared text is removed from their keys, which cannot increase their edit distance, and the
remainder is split into three again. No candidate pair is lost.

For each cell member, `rest` is the text not yet matched and `surplus` is how much longer it is
than the keys it is matched against. `anchor` marks a key split at its own segment boundaries.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    least,
    length,
    levenshtein,
    lit,
    overlay,
    reverse,
    split,
    struct,
    when,
    xxhash64,
    zip_with,
)

from raisebook.scaling.joins import lookup_join, size_fits_broadcast
from raisebook.workspace import checkpoint_rows

MAX_EDITS = 2
NUM_SEGMENTS = MAX_EDITS + 1

# Possible shifts of each segment in a matching key that is 0, 1 or 2 characters longer. The middle
# segment is needed only when both outer segments contain an edit, so it shifts by at most one.
_SEGMENT_PLACEMENTS = [
    (length_diff, segment, shift)
    for length_diff in range(MAX_EDITS + 1)
    for segment in range(NUM_SEGMENTS)
    for shift in range(-segment, segment + 1)
    if abs(length_diff - shift) <= MAX_EDITS - segment
]

# One bit per character, set if it occurs an odd number of times in the key. An edit flips at most
# two bits, so this prunes most candidates far more cheaply than computing their edit distance.
_CHAR_PARITY_SQL = (
    "aggregate(split(key, ''), 0L, (bits, c) -> bits ^ shiftleft(1L, ascii(c)))"
)


def near_duplicate_names(
    filings: DataFrame, min_length: int = 10, comparisons_per_cell: int = 5_000
) -> DataFrame:
    """Return pairs of distinct name keys at Levenshtein distance 1 or 2, with their row counts.

    Keys shorter than `min_length` are excluded because they often match by chance.
    `comparisons_per_cell` only controls when a cell is split further; it does not affect the
    result.
    """
    keys = checkpoint_rows(
        filings.groupBy(col("issuer_name_clean").alias("key"))
        .agg(count("*").alias("filings"))
        .withColumn("parity", expr(_CHAR_PARITY_SQL))
    )
    members = (
        keys.filter(length("key") >= min_length)
        .withColumn("surplus", explode(lit(list(range(MAX_EDITS + 1)))))
        .withColumns(
            {
                "cell": length("key") - col("surplus"),
                "rest": col("key"),
                "anchor": col("surplus") == 0,
            }
        )
    )

    finalised = []
    while True:
        members = _split_into_cells(members)
        oversized = checkpoint_rows(
            _find_oversized_cells(members, comparisons_per_cell)
        )
        cell_count = oversized.count()
        if not cell_count:
            finalised.append(members)
            break
        can_broadcast = size_fits_broadcast(cell_count, columns=3)
        finalised.append(_join_cells(members, oversized, "left_anti", can_broadcast))
        members = checkpoint_rows(
            _join_cells(members, oversized, "left_semi", can_broadcast).distinct()
        )
        members = _strip_common_affixes(members, can_broadcast)
    return _verify_candidate_pairs(reduce(DataFrame.unionByName, finalised))


def _join_cells(
    members: DataFrame, cells: DataFrame, how: str, can_broadcast: bool
) -> DataFrame:
    return lookup_join(
        members,
        cells,
        ["cell"],
        spread_by="key",
        how=how,
        lookup_is_small=can_broadcast,
    )


def _anchor_length() -> Column:
    return length("rest") - col("surplus")


def _split_into_cells(members: DataFrame) -> DataFrame:
    """Assign each member to one sub-cell per segment placement and drop the segment from `rest`."""
    placements = array(
        *[expr(f"struct{placement}") for placement in _SEGMENT_PLACEMENTS]
    )
    rest = col("rest")
    segment = col("segment")
    shift = col("shift")
    start, end = col("start"), col("end")
    return (
        members.select("*", inline(placements).alias("longer_by", "segment", "shift"))
        .filter("longer_by = surplus")
        .withColumns(
            {
                "start": (_anchor_length() * segment / NUM_SEGMENTS).cast("int")
                + shift,
                "end": (_anchor_length() * (segment + 1) / NUM_SEGMENTS).cast("int")
                + shift,
            }
        )
        .filter((start >= 0) & (end <= length(rest)))
        .withColumns(
            {
                "cell": xxhash64("cell", segment, rest.substr(start + 1, end - start)),
                "rest": overlay(rest, lit(""), start + 1, end - start),
                "anchor": col("anchor") & (shift == 0),
            }
        )
        .select(*members.columns)
    )


def _find_oversized_cells(members: DataFrame, max_comparisons: int) -> DataFrame:
    """Return the cells that exceed `max_comparisons` and need further splitting.

    Cells with fewer than three characters left are skipped, as the alphabet bounds their size.
    """
    return (
        members.groupBy("cell")
        .agg(
            (count_if("anchor").cast("double") * count("*")).alias("comparisons"),
            F.max(_anchor_length()).alias("length"),
        )
        .filter(
            (col("comparisons") > max_comparisons) & (col("length") >= NUM_SEGMENTS)
        )
        .select("cell")
    )


def _strip_common_affixes(members: DataFrame, can_broadcast: bool) -> DataFrame:
    """Strip the longest prefix and suffix common to all members of a cell."""
    prefix_len = _common_prefix_length(col("rest"))
    suffix_len = _common_prefix_length(reverse("rest"))
    max_strip = F.min(_anchor_length())
    affix_lengths = members.groupBy("cell").agg(
        least(prefix_len, max_strip).alias("head"),
        least(prefix_len + suffix_len, max_strip).alias("shared"),
    )
    stripped = col("rest").substr(col("head") + 1, length("rest") - col("shared"))
    joined = _join_cells(members, affix_lengths, "inner", can_broadcast)
    return joined.withColumn("rest", stripped).drop("head", "shared")


def _common_prefix_length(text: Column) -> Column:
    """Return a group's common prefix length, which equals that of its min and max strings."""
    mismatches = zip_with(
        split(F.min(text), ""), split(F.max(text), ""), lambda a, b: ~a.eqNullSafe(b)
    )
    return (array_position(array_append(mismatches, True), True) - 1).cast("int")


def _verify_candidate_pairs(members: DataFrame) -> DataFrame:
    """Compare each anchor with the other members of its cell, checking anchor pairs only once."""
    left = members.select("cell", "anchor", "key", "filings", "parity")
    right = left.toDF("cell", *[f"other_{name}" for name in left.columns[1:]])
    should_compare = ~col("other_anchor") | (col("key") < col("other_key"))
    passes_parity = expr("bit_count(parity ^ other_parity)") <= 2 * MAX_EDITS
    distance = when(
        passes_parity & should_compare, levenshtein("key", "other_key", MAX_EDITS)
    )
    pair = struct("key", "filings"), expr(
        "struct(other_key AS key, other_filings AS filings)"
    )
    first, second = least(*pair), greatest(*pair)
    return (
        left.filter("anchor")
        .join(right, "cell")
        .filter(distance > 0)
        .select(
            first["key"].alias("key_a"),
            second["key"].alias("key_b"),
            distance.alias("distance"),
            first["filings"].alias("rows_a"),
            second["filings"].alias("rows_b"),
        )
        .distinct()
    )
