"""Mix sources to target weights by upsampling and downsampling their documents.

Document sizes are summed per source and converted to a sampling rate. Each document is emitted
floor(rate) times, plus once more with probability equal to the fractional part of the rate.
Sampling uses a hash of the document id, so it is deterministic across reruns and task retries.
Sources are never collected to the driver, so this scales to one source per web host.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    shiftrightunsigned,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
)

from raisebook.llm.corpus import join_lookup, text_or_empty
from raisebook.scaling.ordering import with_ordered_columns, with_row_index
from raisebook.workspace import staged

# Adds a `weight` column to a DataFrame with one row per `source`.
Weighting = Callable[[DataFrame], DataFrame]

MAX_REPEATS = 3.0
SEED = 2024

_RANDOM_BITS = 53


def word_count() -> Column:
    """Count the words in `text`, split on ASCII whitespace. Null counts as 0."""
    return regexp_count(text_or_empty(), lit(r"[^\x20\x09-\x0D]+")).cast("long")


def weight_by_name(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> Weighting:
    """Assign weights by source name. The key None matches documents with a null source."""
    weight = when(lit(False), 0.0)
    for source, value in weights.items():
        weight = weight.when(col("source").eqNullSafe(source), float(value))
    return lambda sources: sources.withColumn(
        "weight", weight.otherwise(float(default_weight))
    )


def weight_round_robin(weights: Sequence[float]) -> Weighting:
    """Assign `weights` round-robin to the sources, sorted in code point order with null last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        flagged = sources.withColumn("unnamed", col("source").isNull())
        indexed = with_row_index(flagged, ["unnamed", "source"], "place")
        weight_index = (col("place") % len(weights)).cast("int")
        weight = get(lit([float(value) for value in weights]), weight_index)
        return indexed.select(*sources.columns, weight.alias("weight"))

    return assign_weights


def compute_sampling_rates(
    documents: DataFrame,
    weighting: Weighting,
    *,
    size: Column | None = None,
    budget: float = 1.0,
    max_repeats: float = MAX_REPEATS,
) -> DataFrame:
    """Return `source_size`, `weight`, `target` and `rate` for each `source`, including null.

    A total of `budget` times the corpus size is allocated to sources in proportion to weight. Each
    target is capped at `max_repeats` times the source size, and the excess is redistributed to the
    other sources by weight. `size` measures a document and defaults to its word count. Sources
    with zero size or without a positive weight get rate 0.
    """
    size = word_count() if size is None else size
    source_sizes = documents.groupBy("source").agg(
        coalesce(F.sum(size), lit(0)).alias("source_size")
    )
    sources = weighting(staged(source_sizes, "source-sizes")).withColumns(
        {
            "weight": greatest("weight", lit(0.0)),
            "cap": col("source_size") * max_repeats,
        }
    )
    sources = staged(sources, "source-weights")
    target = least("cap", col("weight") * _solve_size_per_weight(sources, budget))
    rate = coalesce(try_divide(target, "source_size"), lit(0.0))
    return sources.select(
        "source", "source_size", "weight", target.alias("target"), rate.alias("rate")
    )


def with_copy_counts(
    documents: DataFrame, rates: DataFrame, seed: int = SEED
) -> DataFrame:
    """Add `copies` (the number of times to emit the row), `source_size` and `target` to each row.

    Rows with the same id get the same random value; rows with a null id are hashed by content.
    Sources missing from `rates` get zero copies.
    """
    row_struct = struct("*")
    sampling_key = coalesce(col("doc_id").cast("string"), to_json(row_struct))
    hashed = documents.select(
        row_struct.alias("row"),
        "source",
        xxhash64(lit(seed), sampling_key).alias("hash"),
    )
    random_value = shiftrightunsigned("hash", 64 - _RANDOM_BITS) / 2**_RANDOM_BITS
    base_copies = floor("rate")
    copies = coalesce(
        base_copies + (random_value < col("rate") - base_copies).cast("long"), lit(0)
    )
    enriched_row = (
        col("row")
        .withField("source_size", col("source_size"))
        .withField("target", col("target"))
        .withField("copies", copies.cast("int"))
    )
    with_rates = join_lookup(hashed, rates, ["source"], spread_by="hash", how="left")
    return with_rates.select(enriched_row.alias("row")).select("row.*")


def resample_documents(
    documents: DataFrame, rates: DataFrame, seed: int = SEED
) -> DataFrame:
    """Explode each row into the copies given by `with_copy_counts`, numbered from 0 in `copy`."""
    sampled = with_copy_counts(documents, rates, seed).filter("copies > 0")
    return sampled.withColumn("copy", explode(sequence(lit(0), col("copies") - 1)))


def _solve_size_per_weight(sources: DataFrame, budget: float) -> float:
    """Return the target size per unit of weight after redistributing capped sources' excess.

    This is water-filling: sources reach their cap in ascending order of cap / weight. Capping each
    prefix of that order gives a candidate value for the rest, and the correct prefix maximizes it.
    """
    total_size, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    if not total_weight:
        return 0.0
    weighted = sources.filter("weight > 0").withColumn(
        "full_at", col("cap") / col("weight")
    )
    prefix_sum_columns = {"capped_size": col("cap"), "capped_weight": col("weight")}
    ordered = with_ordered_columns(
        weighted, ["full_at", "source"], sum_before=prefix_sum_columns
    )
    size_per_weight = try_divide(
        budget * total_size - col("capped_size"), total_weight - col("capped_weight")
    )
    return ordered.agg(F.max(size_per_weight)).first()[0]
