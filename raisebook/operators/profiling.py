"""Data profiling for a raw delivery, before cleaning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    length,
    lit,
    min_by,
    struct,
    when,
)

from raisebook.functions.dates import parse_date, year_label
from raisebook.functions.text import NULL_TOKENS, is_not_blank, nullify_tokens
from raisebook.schemas import TEXT_FIELDS


def value_counts(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Count rows per value of each text field, including nulls, in a single scan."""
    unpivoted = df.unpivot([], list(fields), "field", "field_value")
    return unpivoted.groupBy("field", "field_value").agg(count("*").alias("row_count"))


def summarise_delivery(raw: DataFrame) -> DataFrame:
    """Count rows per fund type and per year of a valid filing date, including future years."""
    year = year_label(parse_date(col("filing_date")))
    labelled = raw.withColumns({**nullify_tokens(["fund_type"]), "filing_year": year})
    return value_counts(labelled, ["fund_type", "filing_year"]).filter(
        "field_value IS NOT NULL"
    )


def profile_fields(raw: DataFrame, fields: Sequence[str] = TEXT_FIELDS) -> DataFrame:
    """Count each field's null, null-token, blank and populated values.

    Also report the distinct count, maximum length and mode of the populated values.
    """
    value = col("field_value")
    row_count = col("row_count")
    kind = (
        when(value.isNull(), "null")
        .when(value.isin(*NULL_TOKENS), "token")
        .when(is_not_blank(value), "filled")
        .otherwise("blank")
    )
    is_filled = col("kind") == "filled"
    return (
        value_counts(raw, fields)
        .withColumn("kind", kind)
        .groupBy("field")
        .agg(
            *[
                F.sum(when(col("kind") == name, row_count).otherwise(0)).alias(
                    f"{name}_count"
                )
                for name in ("null", "token", "blank", "filled")
            ],
            count_if(is_filled).alias("distinct_count"),
            F.max(when(is_filled, length(value))).alias("max_length"),
            min_by(value, when(is_filled, struct(-row_count, value))).alias(
                "top_value"
            ),
            F.max(when(is_filled, row_count)).alias("top_count"),
        )
        .join(_build_field_list(raw, fields), "field", "right")
        .fillna(
            0,
            [
                "null_count",
                "token_count",
                "blank_count",
                "filled_count",
                "distinct_count",
            ],
        )
    )


def _build_field_list(raw: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return one row per field, so the profile lists every field even for an empty delivery."""
    return raw.sparkSession.range(0, 1, 1, 1).select(
        explode(lit(list(fields))).alias("field")
    )
