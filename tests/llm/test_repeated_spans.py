from functools import reduce

import pytest
from pyspark.sql import DataFrame

from raisebook.llm.corpus import select_id_and_text, scratch_space
from raisebook.llm.de_bruijn import find_unitig_occurrences
from raisebook.llm.repeated_spans import remove_repeated_spans, find_repeated_spans
from tests.llm.support import split_on_whitespace, corpus, random_words
from tests.support import collect_by_key, collect_sorted_rows


def brute_force(texts, window):
    seen, result = set(), {}
    for doc_id in sorted(texts):
        words, removed_positions = split_on_whitespace(texts[doc_id]), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        result[doc_id] = (len(words), len(removed_positions), " ".join(remaining_words))
    return result


def edge_case_texts():
    passage = random_words(1, 60)
    long_doc = random_words(2, 50_000)
    word_lists = [
        passage[10:40],
        passage,
        passage[:19],
        passage[:20],
        ["la"] * 70,
        random_words(3, 25) * 3,
    ]
    word_lists += [
        random_words(n, 9) + passage[n % 30 :] + random_words(100 + n, 30)
        for n in range(10, 50)
    ]
    word_lists += [
        long_doc,
        long_doc[20_000:] + ["end"],
        [word.upper() for word in passage],
    ]
    texts = [" ".join(words) for words in word_lists]
    texts += [None, "", " \t", "\n\x0b ".join(passage) + "\xa0"]
    return {i - 5: text for i, text in enumerate(texts)}


@pytest.mark.usefixtures("as_if_large")
def test_span_removal_matches_brute_force(spark):
    texts = edge_case_texts()
    result_df = remove_repeated_spans(
        corpus(spark, [*texts.items(), (1, texts[1]), (None, texts[1])])
    )
    assert collect_by_key(result_df, *result_df.columns) == brute_force(texts, 20)


@pytest.mark.parametrize("fingerprint_bytes", [5, 1])
def test_dense_graph_result_is_exact_despite_hash_collisions(
    spark, monkeypatch, fingerprint_bytes
):
    monkeypatch.setattr("raisebook.llm.de_bruijn.FINGERPRINT_BYTES", fingerprint_bytes)
    texts = {n: " ".join(random_words(n, 150, vocabulary=6)) for n in range(40)}
    result_df = remove_repeated_spans(corpus(spark, texts), window=6)
    assert collect_by_key(result_df, *result_df.columns) == brute_force(texts, 6)


def test_long_repeat_is_compacted_into_one_span(spark):
    words = random_words(1, 3000)
    first_doc = {1: " ".join(words)}
    second_doc = {2: " ".join(["so", *words[100:], "there"])}
    documents_df = corpus(spark, first_doc).union(corpus(spark, second_doc))
    assert collect_sorted_rows(find_repeated_spans(documents_df)) == [(2, 1, 2901)]


@pytest.mark.parametrize("texts", [{}, {1: None, 2: "short"}])
def test_removes_nothing_when_there_are_no_repeats(spark, texts):
    result_df = remove_repeated_spans(corpus(spark, texts))
    assert collect_by_key(result_df, *result_df.columns) == brute_force(texts, 20)


def test_unitigs_split_where_overlapping_document_starts_or_ends(spark):
    words = random_words(1, 1000)
    word_lists = [words, words, words[400:500]]
    doc_dfs = [
        corpus(spark, {n: " ".join(doc_words)})
        for n, doc_words in enumerate(word_lists)
    ]
    with scratch_space(spark, "graph") as scratch:
        occurrences_df = find_unitig_occurrences(
            select_id_and_text(reduce(DataFrame.union, doc_dfs)), 20, scratch
        )
        source_rows = collect_sorted_rows(
            occurrences_df.filter("is_source"), "doc_id", "start", "edges"
        )
        assert source_rows == [(0, 0, 400), (0, 400, 81), (0, 481, 500)]
        assert collect_sorted_rows(
            occurrences_df.groupBy("unitig").count(), "count"
        ) == [(2,), (2,), (3,)]
