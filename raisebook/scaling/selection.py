"""Exact order statistics without sorting the values or collecting them in one task.

Spark's `percentile` keeps every distinct value in a single task. Here each pass builds a histogram
of bounded size and finds the bucket containing the target rank, and the next pass searches only
that bucket. Each pass narrows the range by a factor of 65,536, so one to three passes are typical.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    floor,
    inline,
    lead,
    lit,
    log1p,
    signum,
    struct,
    when,
)

# The first histogram is logarithmic because the value range is unknown; later ones are linear.
BUCKETS_PER_LOG_UNIT = 2_048
LINEAR_BUCKETS = 65_536


@dataclass(frozen=True)
class RankQuery:
    """A finite numeric column and a function from its non-null count to a zero-based target rank."""

    value: Column
    rank: Callable[[Column], Column]


@dataclass(frozen=True)
class RankedValue:
    """The value at a rank, the next value (None at the last rank) and the total value count."""

    value: float | int
    next_value: float | int | None
    count: int


def values_at_ranks(
    df: DataFrame, queries: Mapping[str, RankQuery]
) -> dict[str, RankedValue]:
    """Evaluate rank queries on same-typed columns in shared passes, omitting out-of-range ranks."""
    value_structs = [
        struct(lit(n).alias("name"), q.value.alias("value")) for n, q in queries.items()
    ]
    values = df.select(inline(array(*value_structs)))
    value = col("value")
    signed_log = signum(value) * log1p(F.abs(value.cast("double")))
    searches = {
        name: (floor(signed_log * BUCKETS_PER_LOG_UNIT), query.rank(col("total")))
        for name, query in queries.items()
    }

    counts, results = {}, {}
    while searches:
        rank_buckets = _find_rank_buckets(values, searches)
        searches = {}
        for bucket in rank_buckets:
            count = counts.setdefault(bucket.name, bucket.total)
            if bucket.place == bucket.size - 1:
                results[bucket.name] = RankedValue(bucket.high, bucket.next_low, count)
            elif bucket.low == bucket.high or bucket.size == 2:
                results[bucket.name] = RankedValue(bucket.low, bucket.high, count)
            else:
                normalised = (value - bucket.low) / (bucket.high - bucket.low)
                in_bucket = value.between(bucket.low, bucket.high)
                sub_bucket = when(in_bucket, floor(normalised * LINEAR_BUCKETS))
                searches[bucket.name] = (sub_bucket, lit(bucket.place))
    return results


def exact_percentile(df: DataFrame, value: Column, fraction: float) -> float | None:
    """Return the linearly interpolated percentile of non-null values, or None if there are none."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, not {fraction}")
    decimal_fraction = Decimal(str(fraction))
    query = RankQuery(value, lambda count: floor((count - 1) * lit(decimal_fraction)))
    result = values_at_ranks(df, {"percentile": query}).get("percentile")
    if result is None:
        return None
    weight = float((result.count - 1) * decimal_fraction % 1)
    return (
        result.value + weight * (result.next_value - result.value)
        if weight
        else result.value
    )


def _find_rank_buckets(
    values: DataFrame, searches: Mapping[str, tuple[Column, Column]]
) -> list[Row]:
    """Return the bucket containing the target rank for each (bucket expression, rank) search."""
    name = col("name")
    bucket = coalesce(*[when(name == n, b) for n, (b, _) in searches.items()])
    rank = coalesce(
        *[when(name == n, r.cast("long")) for n, (_, r) in searches.items()]
    )
    query_window = Window.partitionBy("name")
    ordered_window = query_window.orderBy("bucket")
    return (
        values.withColumn("bucket", bucket)
        .filter("bucket IS NOT NULL")
        .groupBy("name", "bucket")
        .agg(
            F.count("*").alias("size"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .withColumns(
            {
                "below": F.sum("size").over(ordered_window) - col("size"),
                "total": F.sum("size").over(query_window),
                "next_low": lead("low").over(ordered_window),
            }
        )
        .withColumn("place", rank - col("below"))
        .filter("place >= 0 AND place < size")
        .collect()
    )
