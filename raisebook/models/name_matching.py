"""Issuer name matching, trained on name pairs labelled by analysts."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    exists,
    exp,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
    year,
)

from raisebook.functions.text import (
    NAME_STOP_WORDS,
    is_not_blank,
    name_key,
    nullify_tokens,
    trimmed,
)
from raisebook.models.holdout import OPEN, TEST, TRAIN, Predictions, accuracy, has_role
from raisebook.workspace import checkpoint_rows, staged

_SIDES = ("left", "right")
_STOP_WORDS = (*NAME_STOP_WORDS, "CAP")

# Two words or names are a fuzzy match if they differ by at most one edit per this many letters.
_LETTERS_PER_TYPO = 4

# Roman numerals I to LXXXIX, in order: funds number their series in Roman or Arabic numerals.
_ROMAN_NUMERALS = [
    tens + units
    for tens in ("", "X", "XX", "XXX", "XL", "L", "LX", "LXX", "LXXX")
    for units in ("", "I", "II", "III", "IV", "V", "VI", "VII", "VIII", "IX")
][1:]


def match_issuer_names(reviews: DataFrame, test_year: int) -> Predictions:
    """Train on the labelled pairs queued before `test_year`, and score every other pair.

    The features are binary and symmetric in the two names. Training pairs therefore aggregate into
    a few dozen weighted rows, on which the logistic regression iterates.
    """
    same_issuer = col("same_issuer")
    before_test_year = year("queued_at") < test_year
    role = (
        when(same_issuer.isNull(), OPEN).when(before_test_year, TRAIN).otherwise(TEST)
    )
    left_key, right_key = map(
        name_key, nullify_tokens(["left_name", "right_name"]).values()
    )
    features = _features(col("left_words"), col("right_words"))
    pairs = staged(
        reviews.withColumns(
            {f"{s}_words": _words(col(f"{s}_name")) for s in _SIDES}
        ).select(
            "review_id",
            role.alias("role"),
            same_issuer.cast("int").alias("label"),
            (is_not_blank(col("left_name")) & is_not_blank(col("right_name"))).alias(
                "named"
            ),
            ((left_key == right_key) & (left_key != ""))
            .eqNullSafe(True)
            .alias("same_key"),
            *[value.cast("int").alias(name) for name, value in features.items()],
        ),
        "name-pairs",
    )

    scored = _with_probability(pairs, list(features)).withColumn(
        "match_probability", when(col("named"), col("prediction")).otherwise(0.0)
    )
    scored = scored.withColumn("is_match", col("match_probability") >= 0.5)
    output_cols = ("review_id", "role", "match_probability", "is_match")
    actual = col("label") == 1
    metrics = {
        "accuracy": accuracy(actual, col("is_match")),
        "baseline_accuracy": accuracy(actual, col("same_key")),
    }
    return Predictions(
        scored.select(*output_cols, "label", "same_key"), output_cols, metrics
    )


def _with_probability(pairs: DataFrame, feature_cols: list[str]) -> DataFrame:
    """Add a `prediction` to non-training pairs, using `same_key` if training lacks either class."""
    inference_df = pairs.filter(~has_role(TRAIN))
    train_df = checkpoint_rows(
        pairs.filter(has_role(TRAIN) & col("named"))
        .groupBy("label", *feature_cols)
        .count()
    )
    if train_df.select("label").distinct().count() < 2:
        return inference_df.withColumn("prediction", col("same_key").cast("double"))
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
    estimator = LogisticRegression(weightCol="count", regParam=1e-3, tol=1e-5)
    model = estimator.fit(assembler.transform(train_df))
    weights = zip(feature_cols, model.coefficients.toArray().tolist())
    log_odds = sum(
        (col(name) * weight for name, weight in weights), lit(model.intercept)
    )
    return inference_df.withColumn("prediction", 1 / (1 + exp(-log_odds)))


def _words(name: Column) -> Column:
    """Tokenise a name in any script, dropping stop words and converting Roman numerals to digits.

    A name with only stop words keeps them, and a name with no words becomes a single token.
    """
    upper = F.upper(replace(coalesce(trimmed(name), lit("")), lit(".")))
    words = regexp_extract_all(upper, lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    content_words = F.filter(words, lambda word: ~word.isin(*_STOP_WORDS))
    candidates = F.filter(
        array(content_words, words, array(upper)), lambda c: array_size(c) > 0
    )
    numerals = split(lit(" ".join(_ROMAN_NUMERALS)), " ")

    def roman_to_digits(word: Column) -> Column:
        value = array_position(numerals, word)
        return when(value > 0, value.cast("string")).otherwise(word)

    return transform(candidates[0], roman_to_digits)


def _features(left: Column, right: Column) -> dict[str, Column]:
    joined_names = array_join(left, ""), array_join(right, "")
    edit_distance = levenshtein(*joined_names)
    is_fuzzy_match = edit_distance * _LETTERS_PER_TYPO <= greatest(
        *map(length, joined_names)
    )
    only_left = array_except(left, right)
    only_right = array_except(right, left)
    unmatched_counts = _count_unmatched_words(
        only_left, only_right
    ), _count_unmatched_words(only_right, only_left)
    return {
        "identical": edit_distance == 0,
        "one_slip_apart": is_fuzzy_match & (edit_distance <= 2),
        "mistyped": is_fuzzy_match,
        "other_number": exists(
            concat(only_left, only_right), lambda w: w.rlike("^[0-9]+$")
        ),
        "stranger_in_one": greatest(*unmatched_counts) > 0,
        "stranger_in_both": least(*unmatched_counts) > 0,
    }


def _count_unmatched_words(words: Column, other_words: Column) -> Column:
    """Count the `words` that are not a typo, abbreviation or expansion of any of `other_words`."""

    def is_similar(word: Column, other: Column) -> Column:
        edit_distance = levenshtein(word, other)
        lengths = (length(word), length(other))
        is_fuzzy_match = edit_distance * _LETTERS_PER_TYPO <= greatest(*lengths)
        # An abbreviation keeps the first letter and only deletes others, as in MGMT.
        is_abbreviation = (edit_distance == F.abs(lengths[0] - lengths[1])) & (
            F.ascii(word) == F.ascii(other)
        )
        return is_fuzzy_match | is_abbreviation

    return array_size(
        F.filter(words, lambda w: ~exists(other_words, lambda o: is_similar(w, o)))
    )
