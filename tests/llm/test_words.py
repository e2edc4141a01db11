import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from raisebook.llm.batches import split_by_text_size, rebatch_by_group
from raisebook.llm.corpus import deduplicate_by_key, scratch_space
from raisebook.llm.words import ALPHANUMERIC_LOWER_TABLE, WHITESPACE_TABLE, Words
from raisebook.sources.folders import exists
from tests.llm.support import split_on_whitespace, corpus, lower_ascii
from tests.support import collect_sorted_rows

TEXTS = st.lists(st.text("abAB \t\n\x0b\x00\x1c.é\xa0😀", max_size=60), max_size=6)
deterministic_settings = settings(deadline=None, database=None, derandomize=True)


def make_words(texts, table=WHITESPACE_TABLE):
    return Words.of(pa.array([text.encode() for text in texts], pa.binary()), table)


@deterministic_settings
@given(TEXTS)
def test_word_splitting_matches_regex_reference(texts):
    def split_and_join(table):
        return [text.decode() for text in make_words(texts, table).joined().to_pylist()]

    assert split_and_join(WHITESPACE_TABLE) == [
        " ".join(split_on_whitespace(text)) for text in texts
    ]
    alphanumeric_pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    expected = [
        " ".join(re.findall(alphanumeric_pattern, lower_ascii(text))) for text in texts
    ]
    assert split_and_join(ALPHANUMERIC_LOWER_TABLE) == expected


def test_word_hashes_are_consistent_and_do_not_collide():
    tokens = [
        "x" * n + char + "x" * m
        for n in range(20)
        for m in range(20)
        for char in "ab\0"
    ]
    tokens += ["aaaaaaaabbbbbbbbcccccccc", "aaaaaaaaccccccccbbbbbbbb", "\0", "\0\0"]
    words = make_words([" ".join(tokens), "\n".join(reversed(tokens))])
    pairs = set(zip(words.spelled().to_pylist(), words.hashes().tolist()))
    assert len(pairs) == len({word_hash for _, word_hash in pairs}) == len(set(tokens))


@deterministic_settings
@given(st.lists(st.integers(0, 5), min_size=1), st.integers(1, 4))
def test_rebatch_keeps_each_group_in_one_batch(keys, batch_size):
    batches = pa.table({"key": sorted(keys)}).to_batches(batch_size)
    keys_per_batch = [
        batch["key"].to_pylist() for batch in rebatch_by_group(batches, "key")
    ]
    assert sum(keys_per_batch, []) == sorted(keys)
    assert sum(len(set(batch_keys)) for batch_keys in keys_per_batch) == len(set(keys))


def test_splits_batches_by_text_size():
    batch = pa.record_batch({"text": [b"x" * size for size in (40, 40, 40, 500, 0, 1)]})
    assert np.array_equal(
        [part.num_rows for part in split_by_text_size([batch], 100)], [3, 1, 2]
    )


def test_deduplicates_documents_by_id(spark):
    documents = corpus(
        spark, [(1, "a"), (1, "b"), (2, None), (2, None), (None, "c"), (3, "d")]
    )
    assert deduplicate_by_key(documents).columns == documents.columns
    assert collect_sorted_rows(deduplicate_by_key(documents), "doc_id", "text") == [
        (1, "b"),
        (2, None),
        (3, "d"),
    ]


def test_scratch_space_is_deleted_on_context_exit(spark):
    with scratch_space(spark, "trial") as scratch:
        assert scratch.store(spark.range(5).repartition(2), "numbers").count() == 5
    assert not exists(spark, scratch.path)
