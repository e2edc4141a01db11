"""Null-safe joins that handle skew by spreading hot keys across tasks."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    last,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from raisebook.workspace import checkpoint_rows

BROADCAST_LIMIT_BYTES = 32 * 2**20

# A key is hot if its rows exceed one salt bucket. A bucket holds at least 1 / MAX_HOT_KEYS of all
# rows, which caps the number of hot keys at MAX_HOT_KEYS regardless of table size.
MAX_HOT_KEYS = 100_000
SMALLEST_LANE_ROWS = 250
SALT_COLUMN = "_lane"

_BYTES_PER_VALUE = 16


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    join_condition = " AND ".join(
        f"`{key}` <=> `{alias}`" for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), expr(join_condition), how).drop(
        *aliases.values()
    )


def size_fits_broadcast(row_count: int, columns: int, text_bytes: int = 0) -> bool:
    """Return whether a table of known size is small enough to broadcast."""
    return row_count * columns * _BYTES_PER_VALUE + text_bytes <= BROADCAST_LIMIT_BYTES


def fits_broadcast(rows: DataFrame) -> bool:
    """Measure a flat DataFrame in one pass and return whether it is small enough to broadcast."""
    text_columns = [
        name for name, dtype in rows.dtypes if dtype in ("string", "binary")
    ]
    row_count, *byte_sizes = rows.agg(
        count("*"), *[F.sum(octet_length(c)) for c in text_columns]
    ).first()
    return size_fits_broadcast(
        row_count, len(rows.columns), sum(size or 0 for size in byte_sizes)
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if `rows` is small enough, to avoid shuffling the other side."""
    return broadcast(rows) if fits_broadcast(rows) else rows


def prefilter_by_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join `rows` to `keys_df` if `keys_df` is small enough to broadcast.

    Otherwise `rows` is returned unfiltered, so use this only as an optimisation before an exact join.
    """
    if not fits_broadcast(keys_df):
        return rows
    return null_safe_join(rows, broadcast(keys_df), keys_df.columns, "left_semi")


@dataclass(frozen=True)
class Lanes:
    """Salting applied to hot keys only.

    The fact rows of a hot key are spread over as many salt buckets (lanes) as needed, and matching
    lookup rows are replicated to each bucket. All other keys have a single bucket, so their rows
    are not replicated. Buckets are identified by a hash, which is also a fast leading sort key.
    """

    key_hash: Column
    hot_keys: DataFrame

    @classmethod
    def of(cls, facts: DataFrame, keys: Sequence[str]) -> "Lanes":
        key_types = dict(facts.dtypes)
        key_hash = xxhash64(*[col(key).cast(key_types[key]) for key in keys])
        key_counts = facts.groupBy(key_hash.alias("_hot_key")).agg(
            count("*").alias("_rows")
        )
        rows_per_bucket = key_counts.agg(
            greatest(F.sum("_rows") / MAX_HOT_KEYS, lit(SMALLEST_LANE_ROWS))
        )
        num_buckets = ceil(col("_rows") / rows_per_bucket.scalar())
        return cls(
            key_hash,
            key_counts.select("_hot_key", num_buckets.alias("_lanes")).filter(
                "_lanes > 1"
            ),
        )

    def precomputed(self) -> "Lanes":
        """Checkpoint the hot keys so that repeated joins to the same facts compute them once."""
        return Lanes(self.key_hash, checkpoint_rows(self.hot_keys))

    def deal(self, facts: DataFrame, spread_by: str) -> DataFrame:
        """Assign each fact row a salt bucket by hashing `spread_by`, which must vary within a key."""
        return self._placed(
            facts, lambda num_buckets: pmod(xxhash64(spread_by), num_buckets)
        )

    def copy(self, lookup: DataFrame) -> DataFrame:
        """Replicate each lookup row to every salt bucket of its key."""
        return self._placed(
            lookup, lambda num_buckets: explode(sequence(lit(0), num_buckets - 1))
        )

    def _placed(
        self, rows: DataFrame, salt_fn: Callable[[Column], Column]
    ) -> DataFrame:
        """Add the salt column. `salt_fn` maps a key's bucket count to the row's bucket or buckets."""
        return (
            rows.join(
                broadcast(self.hot_keys), self.key_hash == col("_hot_key"), "left"
            )
            .withColumn(SALT_COLUMN, salt_fn(coalesce("_lanes", lit(1))))
            .select(
                *rows.columns, xxhash64(self.key_hash, SALT_COLUMN).alias(SALT_COLUMN)
            )
        )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: str,
    how: str = "left",
    lookup_is_small: bool = False,
) -> DataFrame:
    """Join `facts`, whose join keys may be arbitrarily skewed, to `lookup`.

    Hot keys are salted by the column `spread_by`, which must vary within a key. Callers that have
    checked the size of `lookup` can pass `lookup_is_small` to broadcast it instead.
    """
    if lookup_is_small:
        return null_safe_join(facts, broadcast(lookup), keys, how)
    salting = Lanes.of(facts, keys)
    return null_safe_join(
        salting.deal(facts, spread_by), salting.copy(lookup), [SALT_COLUMN, *keys], how
    ).drop(SALT_COLUMN)


def grid_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    *,
    left_id: str,
    right_id: str,
) -> DataFrame:
    """Inner-join two DataFrames whose join keys may be skewed on either or both sides."""
    left_salting = Lanes.of(left, keys)
    left = left_salting.deal(left, left_id).withColumnRenamed(SALT_COLUMN, "_band")
    right = left_salting.copy(right).withColumnRenamed(SALT_COLUMN, "_band")
    return lookup_join(
        right, left, [*keys, "_band"], spread_by=right_id, how="inner"
    ).drop("_band")


def as_of_join(
    facts: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    day: str,
    *,
    spread_by: str,
) -> DataFrame:
    """Join each fact row to the latest event for its key on or before its `day`.

    `events` must have at most one row per key and day. Both sides are unioned and sorted, so the
    work is linear, whereas a range join would pair every fact with every event for its key.
    """
    payload_columns = [name for name in events.columns if name not in (*keys, day)]
    packed_events = events.select(*keys, day, struct(*payload_columns).alias("_event"))
    salting = Lanes.of(facts, keys)
    is_fact = col("_event").isNull()
    running_window = (
        Window.partitionBy(SALT_COLUMN, *keys)
        .orderBy(day, is_fact)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        salting.deal(facts, spread_by)
        .unionByName(salting.copy(packed_events), allowMissingColumns=True)
        .withColumn("_latest", last("_event", ignorenulls=True).over(running_window))
        .filter(is_fact)
        .select(*facts.columns, "_latest.*")
    )
