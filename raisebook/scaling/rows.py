"""Row-level helpers shared by many operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, max_by, struct, xxhash64


def hash_prefixed_keys(rows: DataFrame, keys: Sequence[str]) -> list[Column | str]:
    """Prepend a hash to `keys` if the first is a string, for the same grouping but a faster sort.

    Spark's sort compares the first eight bytes of the first key before it compares whole rows,
    and ids such as accession numbers share a common prefix.
    """
    first_key_is_string = bool(keys) and dict(rows.dtypes)[keys[0]] == "string"
    return [xxhash64(*keys), *keys] if first_key_is_string else list(keys)


def top_row_per_key(
    rows: DataFrame, keys: Sequence[str], precedence: Column
) -> DataFrame:
    """Return the row with the highest `precedence` for each key.

    Using an aggregate lets partial aggregation reduce hot keys in each task before the shuffle.
    """
    value_columns = [name for name in rows.columns if name not in keys]
    top_row = max_by(struct(*value_columns), precedence)
    aggregated = rows.groupBy(*hash_prefixed_keys(rows, keys)).agg(
        top_row.alias("_best")
    )
    return aggregated.select(
        *[name if name in keys else f"_best.{name}" for name in rows.columns]
    )


def with_column_evaluated_once(
    rows: DataFrame, name: str, expression: Column
) -> DataFrame:
    """Add an expensive column that is evaluated once per row, however many filters reference it.

    Spark pushes a filter below a projection by inlining the projected expression once per
    reference. It does not do so across a generator.
    """
    return rows.withColumn(name, explode(array(expression)))


def split_generated_code(rows: DataFrame) -> DataFrame:
    """Return `rows` unchanged, making codegen put the following steps in a separate Java method.

    Spark fuses consecutive projections into one method, and the JVM never JIT-compiles a method
    over 8,000 bytes, so it runs several times slower. A one-row generator starts a new method
    without ending the stage, and filter pushdown and column pruning still work across it.
    """
    return rows.selectExpr("*", "explode(array(0)) AS _split").drop("_split")
