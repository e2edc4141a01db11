"""Detect outlier offering amounts, either globally or within each fund type."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    get,
    lit,
    log,
    percentile_approx,
    sort_array,
    stddev_pop,
    struct,
    when,
)

from raisebook.scaling.joins import fits_broadcast, lookup_join
from raisebook.scaling.selection import exact_percentile
from raisebook.workspace import checkpoint_rows, staged

OUTLIER_PERCENTILE = 0.99

# Keeps values that lie exactly on a bound, despite floating-point error in the mean.
_BOUND_TOLERANCE = 1e-10


def exact_threshold(
    filings: DataFrame, fraction: float = OUTLIER_PERCENTILE
) -> float | None:
    """Return the interpolated percentile of non-null offering amounts, exact at any data size."""
    return exact_percentile(filings, col("total_offering_amount"), fraction)


def approximate_threshold(
    filings: DataFrame, fraction: float = OUTLIER_PERCENTILE, rank_error: float = 0.0005
) -> float | None:
    """Return an offering amount within `rank_error` of the percentile, using a single pass."""
    approx_percentile = percentile_approx(
        "total_offering_amount", fraction, round(1 / rank_error)
    )
    return filings.agg(approx_percentile).first()[0]


def flag_outliers(filings: DataFrame, threshold: float | None) -> DataFrame:
    """Add `is_outlier_offering`: true strictly above `threshold`, false for a null amount."""
    is_outlier = col("total_offering_amount") > lit(threshold).cast("double")
    return filings.withColumn("is_outlier_offering", coalesce(is_outlier, lit(False)))


def trim_peer_outliers(
    filings: DataFrame, deviations: float = 3.0, max_passes: int = 20
) -> DataFrame:
    """Apply iterative sigma clipping to log offering amounts within each fund type.

    The values retained by a pass always form an interval, so only each fund type's bounds are
    carried between passes. The filings are staged once and only scanned after that.
    """
    offerings = staged(
        filings.filter("total_offering_amount > 0").select(
            "ingest_seq", "fund_type", log("total_offering_amount").alias("size")
        ),
        "peer-offerings",
    )
    log_amount = col("size")

    def join_bounds(bounds: DataFrame, how: str, can_broadcast: bool) -> DataFrame:
        return lookup_join(
            offerings,
            bounds,
            ["fund_type"],
            spread_by="ingest_seq",
            how=how,
            lookup_is_small=can_broadcast,
        )

    remaining, bounds_per_pass, can_broadcast = offerings, [], False
    for pass_no in range(1, max_passes + 1):
        bounds = checkpoint_rows(_compute_trim_bounds(remaining, deviations))
        bounds_per_pass.append(bounds.withColumn("pass_no", lit(pass_no)))
        if bounds.isEmpty():
            break
        # The set of fund types only shrinks, so once the bounds fit a broadcast they always will.
        can_broadcast = can_broadcast or fits_broadcast(bounds)
        remaining = join_bounds(bounds, "inner", can_broadcast).filter(
            "size BETWEEN low AND high"
        )

    all_bounds = reduce(DataFrame.unionByName, bounds_per_pass)
    bounds_by_type = all_bounds.groupBy("fund_type").agg(
        sort_array(collect_list(struct("pass_no", "low", "high"))).alias("limits")
    )
    first_violation = get(
        F.filter("limits", lambda b: ~log_amount.between(b["low"], b["high"])), 0
    )
    return (
        join_bounds(bounds_by_type, "left", fits_broadcast(all_bounds))
        .withColumn("broken", first_violation)
        .select(
            "ingest_seq",
            "fund_type",
            col("broken.pass_no").alias("removed_in_round"),
            when(log_amount > col("broken.high"), "high")
            .when(log_amount < col("broken.low"), "low")
            .alias("side"),
        )
    )


def _compute_trim_bounds(remaining: DataFrame, deviations: float) -> DataFrame:
    """Return this pass's lower and upper bounds for each fund type that still has outliers."""
    stats = remaining.groupBy("fund_type").agg(
        avg("size").alias("mean"),
        (stddev_pop("size") * deviations + _BOUND_TOLERANCE).alias("reach"),
        F.min("size").alias("smallest"),
        F.max("size").alias("largest"),
    )
    return stats.filter(
        "smallest < largest AND (smallest < mean - reach OR largest > mean + reach)"
    ).selectExpr(
        "fund_type",
        "greatest(mean - reach, smallest) AS low",
        "least(mean + reach, largest) AS high",
    )
