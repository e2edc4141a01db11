"""Issuer segmentation into peer groups, using k-means instead of fixed buckets."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, lit, log, stddev_pop

from raisebook.operators.cleaning import filter_valid_issuers
from raisebook.workspace import checkpoint_rows

# A standard deviation this small is floating-point noise in the averages, not real variation.
_MIN_STDDEV = 1e-9


def segment_issuers(
    filings: DataFrame, num_segments: int = 6, seed: int = 2024
) -> DataFrame:
    """Cluster issuers by filing count, offering size, investor count and close rate.

    Features are scaled to unit variance; constant features are ignored.
    """
    features = {
        "log_filings": log(count("*")),
        "mean_log_offering": avg(log("total_offering_amount")),
        "mean_log_investors": avg(log("num_investors")),
        "mean_close_rate": avg("pct_capital_raised"),
    }
    issuers = checkpoint_rows(
        filter_valid_issuers(filings)
        .filter("num_investors > 0 AND pct_capital_raised IS NOT NULL")
        .groupBy("issuer_id")
        .agg(*[value.alias(name) for name, value in features.items()])
    )
    stddevs = (
        issuers.agg(*[stddev_pop(name).alias(name) for name in features])
        .first()
        .asDict()
    )
    scaled = [
        col(name) / std for name, std in stddevs.items() if std and std > _MIN_STDDEV
    ]
    if not scaled:
        return issuers.withColumn("segment", lit(0))

    features_df = issuers.withColumn("features", array_to_vector(array(*scaled)))
    model = KMeans(
        k=num_segments, seed=seed, maxIter=50, tol=5e-3, predictionCol="segment"
    ).fit(features_df)
    return model.transform(features_df).drop("features")
