"""Imputation of missing or indefinite offering amounts."""

from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    exp,
    greatest,
    least,
    lit,
    log,
    percentile_approx,
    when,
)

from raisebook.models.holdout import (
    FILL,
    TEST,
    TRAIN,
    Predictions,
    has_role,
    categorical_token,
)
from raisebook.workspace import staged

NUM_HASHED_CATEGORIES = 256


def impute_offering_amount(filings: DataFrame, test_year: int) -> Predictions:
    """Regress the log offering on filings before `test_year`, test on that year, and impute nulls.

    The amount sold is the strongest predictor, so filings with and without one get separate
    coefficients. The normal equations are solved from a single pass. Estimates are clamped to the
    range seen in training, except that they are never below the amount already sold.
    """
    offering = col("total_offering_amount")
    year = col("filing_year")
    role = (
        when(offering.isNull(), FILL)
        .when((offering > 0) & (year < test_year), TRAIN)
        .when((offering > 0) & (year == test_year), TEST)
    )
    examples = _with_features(
        filings.withColumns({"role": role, "label": log(offering)})
    )
    train_df = examples.filter(has_role(TRAIN))
    inference_df = examples.filter(~has_role(TRAIN))

    min_label, median_label, max_label = train_df.agg(
        F.min("label"), percentile_approx("label", 0.5), F.max("label")
    ).first()
    if median_label is None:
        estimate = lit(None).cast("double")
    else:
        # A small ridge penalty keeps the equations solvable although the categories are collinear.
        inference_df = (
            LinearRegression(solver="normal", regParam=1e-4)
            .fit(train_df)
            .transform(inference_df)
        )
        clamped = least(greatest("prediction", lit(min_label)), lit(max_label))
        estimate = greatest(exp(clamped), "amount_sold")

    scored = inference_df.withColumn("estimated_offering", estimate)
    output_cols = ("ingest_seq", "role", "estimated_offering")
    actual = col("label")
    metrics = {
        "mean_log_error": avg(F.abs(actual - log("estimated_offering"))),
        "baseline_mean_log_error": avg(F.abs(actual - lit(median_label))),
    }
    return Predictions(scored.select(*output_cols, actual), output_cols, metrics)


def _with_features(filings: DataFrame) -> DataFrame:
    log_sold = log("amount_sold")
    log_investors = log("num_investors")
    has_sold = log_sold.isNotNull()
    numeric_features = {
        "log_sold": log_sold,
        "log_investors": log_investors,
        "log_investors_unsold": when(~has_sold, log_investors),
    }
    categorical_features = {
        "has_investors": log_investors.isNotNull(),
        "type": col("fund_type"),
        "form": col("form_type"),
        "exemption": col("federal_exemption"),
    }
    tokens = [
        concat(has_sold.cast("string"), categorical_token(n, v))
        for n, v in categorical_features.items()
    ]
    examples = staged(
        filings.select(
            "ingest_seq",
            "role",
            "label",
            "amount_sold",
            array(*tokens).alias("tokens"),
            *[
                coalesce(value, lit(0.0)).alias(name)
                for name, value in numeric_features.items()
            ],
        ),
        "offering-examples",
    )
    hasher = HashingTF(
        inputCol="tokens", outputCol="hashed", numFeatures=NUM_HASHED_CATEGORIES
    )
    assembler = VectorAssembler(
        inputCols=[*numeric_features, "hashed"], outputCol="features"
    )
    return assembler.transform(hasher.transform(examples))
