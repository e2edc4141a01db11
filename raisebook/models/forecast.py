"""A year-ahead forecast of monthly filing counts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lag,
    lit,
    map_from_entries,
    month,
    struct,
    trunc,
    try_divide,
    try_element_at,
    when,
)

from raisebook.functions.dates import month_label

# Prior weights, in filings, for shrinking each class's growth and seasonality toward the market's.
GROWTH_PRIOR_WEIGHT = 500
SEASONALITY_PRIOR_WEIGHT = 10_000


def forecast_monthly_filings(
    filings: DataFrame, year: int, history_years: int = 4
) -> DataFrame:
    """Forecast each month of `year` per asset class, alongside actual and prior-year counts.

    The forecast is an annual total, projected at a constant growth rate, times the month's seasonal
    share. Only the `history_years` before `year` are used, so the actuals are a valid holdout.
    Months with no filings in any class, and years with no filings for a given class, are treated
    as missing data (a late start or a gap) and excluded from the fit.
    """
    years_ago = lit(year) - col("filing_year")
    counts_df = (
        filings.filter(years_ago.between(0, history_years))
        .groupBy("asset_class_group", trunc("filing_date", "month").alias("month"))
        .count()
        .groupBy("asset_class_group")
        .agg(map_from_entries(collect_list(struct("month", "count"))).alias("by_month"))
    )
    months = expr(
        f"sequence(make_date({year - history_years}, 1, 1), make_date({year}, 12, 1),"
        " INTERVAL 1 MONTH)"
    )
    # From here on there is one row per class and month, so the window operations are cheap.
    monthly_df = counts_df.withColumn("month", explode(months)).select(
        "asset_class_group",
        "month",
        month("month").alias("month_no"),
        (year - F.year("month")).alias("age"),
        coalesce(try_element_at("by_month", col("month")), lit(0)).alias("filings"),
    )

    count = col("filings")
    class_col = "asset_class_group"
    yoy_window = Window.partitionBy(class_col, "month_no").orderBy("month")
    is_observed = (
        (col("age") >= 1)
        & (_window_sum(count, "month") > 0)
        & (_window_sum(count, class_col, "age") > 0)
    )
    monthly_df = monthly_df.withColumn("known", when(is_observed, count)).withColumns(
        {
            "known_before": lag("known").over(yoy_window),
            "last_year_filings": lag(count).over(yoy_window),
        }
    )

    observed = col("known")
    lagged = col("known_before")
    paired_current = when(lagged.isNotNull(), observed)
    paired_prior = when(observed.isNotNull(), lagged)
    fitted_df = monthly_df.withColumns(
        {
            "growth": _shrink_ratio_to_market(
                paired_current, paired_prior, GROWTH_PRIOR_WEIGHT
            ),
            "season": _shrink_ratio_to_market(
                observed, observed, SEASONALITY_PRIOR_WEIGHT, "month_no"
            ),
        }
    )
    # Solve for the annual total that, backcast at the growth rate, sums to the observed filings.
    share_of_total = when(
        observed.isNotNull(), col("season") * F.pow("growth", -col("age"))
    )
    annual_total = try_divide(
        _window_sum(observed, class_col), _window_sum(share_of_total, class_col)
    )
    return (
        fitted_df.withColumn("forecast_filings", annual_total * col("season"))
        .filter("age = 0 AND forecast_filings IS NOT NULL")
        .select(
            class_col,
            month_label(col("month")).alias("filing_month"),
            count.alias("actual_filings"),
            "last_year_filings",
            "forecast_filings",
        )
    )


def _window_sum(value: Column, *partition_cols: str) -> Column:
    return coalesce(F.sum(value).over(Window.partitionBy(*partition_cols)), lit(0))


def _shrink_ratio_to_market(
    numerator: Column, denominator: Column, prior_weight: int, *extra_keys: str
) -> Column:
    """Shrink a class's ratio of sums toward the market's. `extra_keys` partition the numerator."""
    market_ratio = coalesce(
        try_divide(_window_sum(numerator, *extra_keys), _window_sum(denominator)),
        lit(1.0),
    )
    class_numerator = _window_sum(numerator, "asset_class_group", *extra_keys)
    class_denominator = _window_sum(denominator, "asset_class_group")
    return (class_numerator + market_ratio * prior_weight) / (
        class_denominator + prior_weight
    )
