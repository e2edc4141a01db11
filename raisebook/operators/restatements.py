"""Compare measures between two versions of a report."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, every, lit, when


def diff_report_measures(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per key and changed measure, comparing keys and values null-safely.

    `keys` names one or two columns, which are returned as strings. `change` indicates whether the
    report row was `added`, `removed` or `restated`.
    """
    measures = [name for name in after.columns if name not in keys]
    first_key, second_key, *_ = *map(col, keys), lit(None)

    def unpivot_measures(report: DataFrame, is_new: bool) -> DataFrame:
        return report.select(
            first_key.cast("string").alias("key_1"),
            second_key.cast("string").alias("key_2"),
            lit(is_new).alias("is_new"),
            *[col(name).cast("double") for name in measures],
        ).unpivot(["key_1", "key_2", "is_new"], measures, "measure", "value")

    is_new, value = col("is_new"), col("value")
    change_type = when(every(is_new), "added").when(every(~is_new), "removed")
    return (
        unpivot_measures(before, False)
        .union(unpivot_measures(after, True))
        .groupBy("key_1", "key_2", "measure")
        .agg(
            change_type.otherwise("restated").alias("change"),
            F.max(when(~is_new, value)).alias("value_before"),
            F.max(when(is_new, value)).alias("value_after"),
        )
        .filter("value_before IS DISTINCT FROM value_after")
    )
