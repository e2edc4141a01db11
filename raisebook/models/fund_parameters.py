"""The size and investor distributions of each fund type, fitted to real filings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    log,
    regr_intercept,
    regr_slope,
    stddev_pop,
    when,
)

from raisebook.workspace import checkpoint_rows


def fit_fund_type_parameters(cleaned: DataFrame) -> DataFrame:
    """Fit each fund type's weight, log-normal size, and regression of log investors on log size.

    A type with a single distinct offering amount gets zero sigma and a null slope and intercept.
    """
    log_size = log("total_offering_amount")
    log_investors = log("num_investors")
    has_variance = F.min("total_offering_amount") < F.max("total_offering_amount")
    fitted = checkpoint_rows(
        cleaned.filter(
            "NOT is_duplicate AND total_offering_amount > 0 AND num_investors > 0"
            " AND fund_type IS NOT NULL"
        )
        .groupBy("fund_type")
        .agg(
            count("*").alias("filing_count"),
            avg(log_size).alias("mu"),
            when(has_variance, stddev_pop(log_size)).otherwise(0.0).alias("sigma"),
            when(has_variance, regr_slope(log_investors, log_size)).alias("slope"),
            when(has_variance, regr_intercept(log_investors, log_size)).alias(
                "intercept"
            ),
        )
    )
    weight = col("filing_count") / fitted.agg(F.sum("filing_count")).scalar()
    return fitted.select(
        "fund_type",
        "filing_count",
        weight.alias("weight"),
        "mu",
        "sigma",
        "slope",
        "intercept",
    )
