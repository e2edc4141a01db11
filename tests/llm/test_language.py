import math
import re
from collections import Counter

import pytest

from raisebook.llm.language import LanguageModel
from tests.llm.support import corpus, with_conflicting_columns
from tests.support import collect_by_key, create_dataframe, collect_sorted_rows

EXAMPLES = [
    ("en", "The cat and the dog, with this thing."),
    ("en", "Nothing there"),
    ("de", "Der Hund und die Katze, schön übel."),
    ("ru", "Кошка и собака"),
    ("de", None),
    (None, "zzz zzz"),
]


def fit_model(spark, examples):
    return LanguageModel.fit(
        with_conflicting_columns(
            create_dataframe(spark, examples, "lang string, text string")
        )
    )


def count_ngrams(text):
    text = re.sub(r"[\x00-\x40\x5B-\x60\x7B-\x7F]+", " ", f" {text or ''} ").lower()
    return Counter(
        text[i : i + n] for n in range(1, 5) for i in range(len(text) - n + 1)
    )


def test_scores_match_naive_bayes_without_feature_hashing(spark):
    examples = [("x", "abba ab"), ("x", "b"), ("y", "Baa, BA!")]
    counts = {
        "x": count_ngrams("abba ab") + count_ngrams("b"),
        "y": count_ngrams("Baa, BA!"),
    }
    vocabulary = counts["x"] + counts["y"]
    query_ngrams = [
        ngram for ngram in count_ngrams("bab c").elements() if ngram in vocabulary
    ]
    scores = {"x": 2, "y": 1}
    for lang, lang_counts in counts.items():
        total = lang_counts.total() + 0.1 * len(vocabulary)
        scores[lang] *= math.prod(
            (lang_counts[ngram] + 0.1) / total for ngram in query_ngrams
        )
    expected_lang = max(scores, key=scores.get)
    (row,) = fit_model(spark, examples).predict(corpus(spark, {1: "bab c"})).collect()
    assert row.lang_pred == expected_lang
    assert row.score == pytest.approx(
        scores[expected_lang] / sum(scores.values()), 1e-4
    )


def test_predict_handles_edge_case_rows(spark):
    rows = [
        (1, "THE THING"),
        (1, "THE THING"),
        (2, "СОБАКА"),
        (3, None),
        (4, ""),
        (5, "12 € ?"),
    ]
    rows += [(6, "the cat " * 100 + "schön und übel " * 200_000), (None, "die Katze")]
    predictions_df = fit_model(spark, EXAMPLES).predict(corpus(spark, rows))
    expected = [
        (1, "en"),
        (1, "en"),
        (2, "ru"),
        (3, "und"),
        (4, "und"),
        (5, "und"),
        (6, "de"),
    ]
    assert collect_sorted_rows(predictions_df, "doc_id", "lang_pred") == [
        *expected,
        (None, "de"),
    ]
    assert all(0 <= row.score <= 1 for row in predictions_df.collect())


def test_ties_are_broken_alphabetically(spark):
    predictions_df = fit_model(spark, [("b", "same"), ("a", "same")]).predict(
        corpus(spark, {1: "same"})
    )
    assert collect_by_key(predictions_df, "doc_id", "lang_pred", "score") == {
        1: ("a", 0.5)
    }


def test_empty_tables(spark):
    assert collect_sorted_rows(
        fit_model(spark, []).predict(corpus(spark, {1: "word"}))
    ) == [(1, "und", 0.0)]
    assert fit_model(spark, EXAMPLES).predict(corpus(spark, {})).collect() == []


def test_fit_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 256"):
        fit_model(spark, [(f"l{n}", "a") for n in range(300)])
