import random
from itertools import combinations

import numpy as np
import pytest

from raisebook.llm.factorization import FactorizationMachine, SparseRows, TrainingConfig
from raisebook.llm.toxicity import ToxicityModel
from tests.llm.support import corpus, random_words, with_conflicting_columns
from tests.support import collect_by_key, create_dataframe

# Synthetic vocabulary: a text is toxic only if it pairs a toxic word with an identity term.
TOXIC_WORDS = ("grubby", "witless", "mangy")
IDENTITY_TERMS = ("martians", "gnomes", "robots")


def make_labels(spark, rows):
    return with_conflicting_columns(
        create_dataframe(spark, rows, "doc_id long, toxic int")
    )


def test_factorization_machine_sums_pairwise_interactions():
    rng = np.random.default_rng(1)
    model = FactorizationMachine(
        np.array([0.1]), rng.normal(size=5), rng.normal(size=(3, 5))
    )
    features = {0: 0.5, 2: 0.2, 3: 0.4}
    logit = 0.1 + sum(model.weights[i] * features[i] for i in features)
    for i, j in combinations(features, 2):
        logit += model.factors[:, i] @ model.factors[:, j] * features[i] * features[j]
    rows = SparseRows(
        np.array([0, 0, 3]), np.array([*features]), np.array([*features.values()])
    )
    assert model.probabilities(rows) == pytest.approx(1 / (1 + np.exp([-0.1, -logit])))


def test_learns_term_interactions_that_linear_model_misses(spark):
    rng, texts, true_labels = random.Random(1), {}, {}
    for doc_id in range(2400):
        terms = rng.sample(TOXIC_WORDS + IDENTITY_TERMS, 2)
        texts[doc_id] = " ".join(random_words(doc_id, 12, vocabulary=40) + terms)
        true_labels[doc_id] = int(len(set(terms) & set(TOXIC_WORDS)) == 1)
    documents = corpus(spark, texts)
    train_labels = make_labels(
        spark, [pair for pair in true_labels.items() if pair[0] < 2000]
    )

    def held_out_accuracy(rank):
        model = ToxicityModel.fit(
            documents, train_labels, training=TrainingConfig(rank=rank)
        )
        predicted = collect_by_key(
            model.score(documents.filter("doc_id >= 2000")), "doc_id", "predicted"
        )
        return np.mean(
            [true_labels[doc_id] == label for doc_id, label in predicted.items()]
        )

    assert held_out_accuracy(rank=0) < 0.75
    assert held_out_accuracy(rank=4) > 0.97


def test_scores_edge_case_rows_without_truncation(spark):
    texts = {
        n: " ".join(random_words(n, 20, 60) + ["grubby"] * 2 * (n % 2))
        for n in range(200)
    }
    label_rows = [(n, n % 2) for n in texts] + [(1, 0), (2, None), (None, 1), (999, 1)]
    model = ToxicityModel.fit(
        corpus(spark, texts), make_labels(spark, label_rows), sample_per_class=60
    )
    non_toxic_text = " ".join(random_words(1, 300_000, 60))
    rows = [
        (1, None),
        (2, ""),
        (3, non_toxic_text),
        (4, non_toxic_text + " GRUBBY!" * 30_000),
        (4, "w1"),
        (None, "w2"),
    ]
    scored = model.score(corpus(spark, rows)).collect()
    assert [row.doc_id for row in scored if row.predicted] == [4]
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)


@pytest.mark.parametrize(("verdicts", "score"), [([], 0.5), ([(1, 0), (2, 0)], 0.25)])
def test_scores_are_constant_when_a_class_is_missing(spark, verdicts, score):
    documents = corpus(spark, {1: "some words", 2: "some more"})
    model = ToxicityModel.fit(documents, make_labels(spark, verdicts))
    assert collect_by_key(model.score(documents), "doc_id", "score") == pytest.approx(
        {1: score, 2: score}
    )
    assert model.score(corpus(spark, {})).collect() == []
