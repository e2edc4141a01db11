"""Running totals, lag and lead over groups or whole tables that are too large for one task.

A window function sends each group to a single task. Here the rows are instead range-partitioned
by sort order into blocks. Windows run within each block, and a summary table with at most two rows
per block carries values across block boundaries.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    coalesce,
    col,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from raisebook.scaling.joins import null_safe_join
from raisebook.scaling.rows import hash_prefixed_keys
from raisebook.workspace import checkpoint_rows

_BLOCK_COLUMN = "_block"


def with_ordered_columns(
    df: DataFrame,
    order_by: Sequence[str],
    *,
    within: Sequence[str] = (),
    sum_before: Mapping[str, Column] | None = None,
    last_before: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
    following: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add window columns, partitioned by `within` and ordered by `order_by`.

    `order_by` is ascending and must be unique within a group. Each mapping is keyed by output
    column name: `sum_before` sums a value over the preceding rows (0 for the first row),
    `last_before` takes their last non-null value, and `previous` and `following` act as lag and
    lead. The last three return null when there is no such value.
    """
    # Range bounds are sampled, so checkpoint the blocks to give every reader the same partitioning.
    blocks = checkpoint_rows(
        df.repartitionByRange(*within, *order_by).withColumn(
            _BLOCK_COLUMN, spark_partition_id()
        )
    )
    sort_key = struct(*order_by)
    block_window = Window.partitionBy(
        *hash_prefixed_keys(df, within), _BLOCK_COLUMN
    ).orderBy(*order_by)
    cross_block_window = Window.partitionBy(*within).orderBy(_BLOCK_COLUMN)
    preceding_frame = (Window.unboundedPreceding, -1)

    block_aggs, carry_exprs, output_exprs = {}, {}, {}
    for name, value in (sum_before or {}).items():
        block_aggs[name] = F.sum(value)
        carry_exprs[name] = F.sum(name).over(
            cross_block_window.rowsBetween(*preceding_frame)
        )
        local_value = F.sum(value).over(block_window.rowsBetween(*preceding_frame))
        output_exprs[name] = coalesce(name, lit(0)) + coalesce(local_value, lit(0))
    for name, value in (last_before or {}).items():
        block_aggs[name] = max_by(value, when(value.isNotNull(), sort_key))
        carry_exprs[name] = last(name, ignorenulls=True).over(
            cross_block_window.rowsBetween(*preceding_frame)
        )
        local_value = last(value, ignorenulls=True).over(
            block_window.rowsBetween(*preceding_frame)
        )
        output_exprs[name] = coalesce(local_value, name)
    for columns, boundary_agg, offset_fn in (
        (previous, max_by, lag),
        (following, min_by, lead),
    ):
        for name, value in (columns or {}).items():
            block_aggs[name] = boundary_agg(value, sort_key)
            carry_exprs[name] = offset_fn(name).over(cross_block_window)
            is_boundary = offset_fn(_BLOCK_COLUMN).over(block_window).isNull()
            output_exprs[name] = when(is_boundary, col(name)).otherwise(
                offset_fn(value).over(block_window)
            )

    carry_values = (
        _get_block_boundary_rows(blocks, within)
        .groupBy(_BLOCK_COLUMN, *within)
        .agg(*[value.alias(name) for name, value in block_aggs.items()])
        .withColumns(carry_exprs)
    )
    joined = null_safe_join(
        blocks, broadcast(carry_values), [_BLOCK_COLUMN, *within], "left"
    )
    # Hash partitioning on the block id would give some tasks several blocks and others none.
    repartitioned = joined.repartitionById(
        max(blocks.rdd.getNumPartitions(), 1), _BLOCK_COLUMN
    )
    return repartitioned.withColumns(output_exprs).drop(_BLOCK_COLUMN)


def with_row_index(df: DataFrame, order_by: Sequence[str], name: str) -> DataFrame:
    """Add a consecutive, zero-based row index in ascending `order_by` order."""
    return with_ordered_columns(df, order_by, sum_before={name: lit(1)})


def _get_block_boundary_rows(blocks: DataFrame, within: Sequence[str]) -> DataFrame:
    """Return the rows of each block's first and last groups, the only ones that can span blocks."""
    if not within:
        return blocks
    group_key = struct(*within)
    boundary_keys = blocks.groupBy(_BLOCK_COLUMN).agg(
        array(F.min(group_key), F.max(group_key)).alias("_ends")
    )
    return blocks.join(broadcast(boundary_keys), _BLOCK_COLUMN).filter(
        array_contains("_ends", group_key)
    )
