"""Fund type prediction for unclassified filings."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    concat,
    floor,
    get,
    lit,
    log1p,
    split,
    when,
)

from raisebook.functions.labels import OTHER
from raisebook.models.holdout import (
    FILL,
    TEST,
    TRAIN,
    Predictions,
    accuracy,
    has_role,
    categorical_token,
)
from raisebook.operators.quality import row_rules
from raisebook.workspace import staged

NUM_HASHED_FEATURES = 2**17


def predict_fund_type(filings: DataFrame, test_year: int) -> Predictions:
    """Train on classified filings before `test_year`, test on that year, and predict missing types.

    Naive Bayes over name tokens and binned numeric features trains in a single pass, and feature
    hashing keeps the model size independent of the vocabulary size.
    """
    is_labelled = col("asset_class_group") != OTHER
    role = (
        when(row_rules()["unclassified_fund_type"], FILL)
        .when(is_labelled & (col("filing_year") < test_year), TRAIN)
        .when(is_labelled & (col("filing_year") == test_year), TEST)
    )
    examples = staged(
        filings.select(
            "ingest_seq",
            role.alias("role"),
            "fund_type",
            _feature_tokens().alias("tokens"),
        ),
        "fund-type-examples",
    )
    examples = HashingTF(
        inputCol="tokens",
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
        binary=True,
    ).transform(examples)
    train_df = examples.filter(has_role(TRAIN))
    inference_df = examples.filter(~has_role(TRAIN))

    if train_df.isEmpty():
        predicted = lit(None)
        confidence = lit(None)
        majority_class = None
    else:
        indexer = StringIndexer(inputCol="fund_type", outputCol="label").fit(train_df)
        inference_df = (
            NaiveBayes(smoothing=0.1)
            .fit(indexer.transform(train_df))
            .transform(inference_df)
        )
        predicted = get(lit(indexer.labels), col("prediction").cast("int"))
        confidence = array_max(vector_to_array(col("probability")))
        majority_class = indexer.labels[0]

    scored = inference_df.withColumns(
        {
            "predicted_type": predicted.cast("string"),
            "confidence": confidence.cast("double"),
        }
    )
    output_cols = ("ingest_seq", "role", "predicted_type", "confidence")
    actual = col("fund_type")
    metrics = {
        "accuracy": accuracy(actual, col("predicted_type")),
        "baseline_accuracy": accuracy(actual, lit(majority_class)),
    }
    return Predictions(scored.select(*output_cols, actual), output_cols, metrics)


def _feature_tokens() -> Column:
    features = {
        "offering": floor(log1p("total_offering_amount")),
        "raised": floor(col("pct_capital_raised") * 5),
        "investors": floor(log1p("num_investors") * 2),
        "exemption": col("federal_exemption"),
        "state": col("state_of_incorporation"),
    }
    name_tokens = split(coalesce("issuer_name_clean", lit("")), " ")
    return concat(
        name_tokens,
        array(*[categorical_token(name, value) for name, value in features.items()]),
    )
