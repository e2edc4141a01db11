"""Validate states of incorporation against the accepted state codes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, upper, when

from raisebook.functions.numbers import to_money_total
from raisebook.functions.text import trimmed
from raisebook.operators.quality import CLEAN


def validate_states(serving: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Return filing counts and Clean capital per state, marked `valid`, `unknown` or `missing`.

    Codes are trimmed and upper-cased before matching; full state names are not mapped to codes.
    """
    is_clean = col("quality_tier") == CLEAN
    normalised_code = upper(trimmed(col("state_of_incorporation")))
    state_totals = serving.groupBy(normalised_code.alias("state_code")).agg(
        count("*").alias("filing_count"),
        count_if(is_clean).alias("clean_count"),
        to_money_total(F.sum(when(is_clean, col("total_offering_amount")))).alias(
            "clean_capital"
        ),
    )
    status = (
        when(col("state_code").isNull(), "missing")
        .when(col("area").isNull(), "unknown")
        .otherwise("valid")
    )
    return state_totals.join(state_codes, "state_code", "left").select(
        "state_code",
        status.alias("status"),
        "area",
        "filing_count",
        "clean_count",
        "clean_capital",
    )
