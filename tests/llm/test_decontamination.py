import re
from itertools import combinations

import pytest

from raisebook.llm.decontamination import compute_contamination, find_contamination
from raisebook.llm.positional_index import PositionalIndex
from tests.llm.support import (
    corpus,
    lower_ascii,
    random_words,
    with_conflicting_columns,
)
from tests.support import collect_by_key, create_dataframe, collect_sorted_rows


def make_benchmark_items(spark, items):
    return with_conflicting_columns(
        create_dataframe(spark, items, "item_id long, text string")
    )


def tokenise_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def brute_force(text, items, window, slop):
    words = tokenise_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenise_words(item_text)
        size = min(window, len(item_words))
        phrases = {
            tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)
        }
        for start in range(len(words) if size else 0):
            candidate_positions = range(start + 1, min(start + size + slop, len(words)))
            for tail_positions in combinations(candidate_positions, size - 1):
                if tuple(words[i] for i in (start, *tail_positions)) in phrases:
                    matched_positions.update(
                        range(start, max((start, *tail_positions)) + 1)
                    )
                    matched_ids.add(item_id)
                    break
    return (
        len(words),
        len(matched_positions),
        sorted(matched_ids - {None}),
        bool(matched_positions),
    )


def test_contamination_matches_brute_force(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("raisebook.llm.positional_index.QUERY_BLOCK_BYTES", 300)
    item_words = random_words(1, 30)
    items = [
        (1, " ".join(item_words)),
        (2, " ".join(item_words[15:] + random_words(2, 9))),
        (3, "Näive CAFÉ, 42"),
    ]
    items += [
        (4, None),
        (5, "?!"),
        (6, "la " * 12),
        (6, "la " * 12),
        (None, "orphan"),
        (7, "two"),
    ]
    items += [(10 + n, " ".join(random_words(n, 14, vocabulary=2))) for n in range(4)]
    texts = {
        1: "-".join(item_words).upper(),
        2: " ".join(item_words[:9] + ["x"] + item_words[9:18]),
        3: " ".join(random_words(3, 20_000) + item_words[20:]),
        4: "näive cafÉ 42 and näive café 42",
        5: None,
        6: "",
        7: "la " * 25,
        8: "an orphan, two two",
        # A phrase must not match across a document boundary.
        9: " ".join(item_words[:5]),
        10: " ".join(item_words[5:10]),
    } | {20 + n: " ".join(random_words(50 + n, 300, vocabulary=2)) for n in range(8)}
    documents_df = corpus(
        spark, [*texts.items(), (7, texts[7]), (None, "two")], partitions=1
    )
    PositionalIndex.build(
        documents_df.orderBy("doc_id"), str(tmp_path / "index"), segment_bytes=2000
    )

    result_df = compute_contamination(
        PositionalIndex(spark, str(tmp_path / "index")),
        make_benchmark_items(spark, items),
    )
    expected = {
        doc_id: brute_force(text, items, 10, 0) for doc_id, text in texts.items()
    }
    assert collect_by_key(result_df, *result_df.columns) == expected


@pytest.mark.parametrize("slop", [1, 3])
def test_proximity_search_matches_brute_force(spark, slop):
    texts = {n: " ".join(random_words(n, 40, vocabulary=5)) for n in range(30)}
    items = [
        (n, " ".join(random_words(100 + n, 2 + n, vocabulary=5))) for n in range(4)
    ]
    result_df = find_contamination(
        corpus(spark, texts, 1), make_benchmark_items(spark, items), slop=slop
    )
    expected = {
        doc_id: brute_force(text, items, 10, slop) for doc_id, text in texts.items()
    }
    assert collect_by_key(result_df, *result_df.columns) == expected


def test_search_returns_word_positions(spark, tmp_path):
    texts = {1: "The quick fox. A quick brown fox!", 2: "fox quick"}
    index = PositionalIndex.build(corpus(spark, texts), str(tmp_path / "index"))
    phrase_df = create_dataframe(
        spark, [("q", "quick fox")], "item_id string, text string"
    )
    assert collect_sorted_rows(index.search(phrase_df)) == [(1, "q", 1, 3)]
    assert collect_sorted_rows(index.search(phrase_df, slop=1)) == [
        (1, "q", 1, 3),
        (1, "q", 4, 7),
    ]


def test_empty_tables(spark):
    assert (
        find_contamination(
            corpus(spark, {}), make_benchmark_items(spark, [(1, "a")])
        ).collect()
        == []
    )
    unmatched_df = find_contamination(
        corpus(spark, {1: "a b", 2: None}), make_benchmark_items(spark, [])
    )
    assert collect_sorted_rows(unmatched_df) == [
        (1, 2, 0, [], False),
        (2, 0, 0, [], False),
    ]
