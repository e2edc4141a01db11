import random
from itertools import combinations

import numpy as np
import pytest

from raisebook.llm.batches import sizes_to_offsets
from raisebook.llm.hyperminhash import EMPTY_REGISTER, HyperMinHash, ShingleSets
from raisebook.llm.near_duplicates import near_duplicates
from tests.llm.support import split_on_whitespace, corpus, lower_ascii, random_words
from tests.support import collect_by_key


def brute_force(texts):
    shingles = {}
    for doc_id, text in texts.items():
        words = split_on_whitespace(lower_ascii(text))
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
    component_ids = {doc_id: doc_id for doc_id in texts}
    for a, b in combinations(texts, 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 75 * len(
            shingles[a] | shingles[b]
        ):
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = {
                key: low if value == high else value
                for key, value in component_ids.items()
            }
    return {
        key: (len(shingles[key]), value, key == value)
        for key, value in component_ids.items()
    }


def edge_case_texts():
    rng = random.Random(1)
    base = random_words(1, 120)
    passage = random_words(2, 100)
    chain = random_words(3, 400)
    long_doc = random_words(4, 60_000)
    word_lists = [long_doc, long_doc[:-500], long_doc[:30_000]]
    # Edited variants of a text that is not in the corpus, ranging from nearly identical to
    # well below the similarity threshold.
    for variant in range(120):
        edit_positions = rng.sample(range(len(base)), 1 + variant % 5)
        word_lists.append(
            [
                f"edit{variant}" if i in edit_positions else word
                for i, word in enumerate(base)
            ]
        )
    word_lists += [
        passage + random_words(100 + suffix_length, suffix_length)
        for suffix_length in range(4, 90, 2)
    ]
    word_lists += [chain[start : start + 100] for start in range(0, 300, 12)]
    # Pairs exactly at the similarity threshold and just below it.
    word_lists += [
        random_words(5, 7),
        random_words(5, 8),
        random_words(6, 79),
        random_words(6, 104),
        random_words(7, 78),
        random_words(7, 104),
    ]
    texts = (
        [" ".join(words) for words in word_lists]
        + ["Same old words"] * 40
        + ["x " * 50]
    )
    texts += [
        None,
        None,
        "",
        " \n",
        "same\tOLD words ",
        "É",
        "é",
        "a b",
        "b a",
        "a\xa0b",
    ]
    rng.shuffle(texts)
    return {3 * i - 20: text for i, text in enumerate(texts)}


@pytest.mark.usefixtures("as_if_large")
def test_connected_components_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr("raisebook.llm.near_links.BLOCK_SHINGLES", 6000)
    texts = edge_case_texts()
    rows = [*texts.items(), next(iter(texts.items())), (None, "Same old words")]
    result_df = near_duplicates(corpus(spark, rows))
    assert result_df.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert collect_by_key(result_df, *result_df.columns) == brute_force(texts)


def test_empty_table(spark):
    assert near_duplicates(corpus(spark, {})).collect() == []


def random_pairs(num_shared, num_unique, pairs):
    """Return two batches of shingle sets; sets at the same index share `num_shared` elements."""
    rng = np.random.default_rng(1)
    values = rng.integers(
        2**64, size=(pairs, num_shared + 2 * num_unique), dtype=np.uint64
    )
    offsets = sizes_to_offsets([num_shared + num_unique] * pairs)
    return [
        ShingleSets(side.ravel(), offsets)
        for side in (values[:, num_unique:], values[:, :-num_unique])
    ]


def test_register_encodes_leading_zeros_and_mantissa():
    min_hash = 0b0001_0110_0000_001 << 33
    larger_hash = 1 << 47
    shingle_sets = ShingleSets(
        np.array([min_hash, larger_hash], np.uint64), np.array([0, 2])
    )
    registers = HyperMinHash().registers(shingle_sets)[0]
    assert divmod(registers[0], 2**10) == (3 + 1, 0b0110_0000_00)
    assert (registers[1:] == EMPTY_REGISTER).all()


@pytest.mark.parametrize(("shared", "own"), [(400, 800), (1500, 250)])
def test_jaccard_estimate_corrects_for_collisions(shared, own):
    sketch = HyperMinHash(mantissa_bits=1)
    left, right = random_pairs(shared, own, pairs=400)
    registers = sketch.registers(left), sketch.registers(right)
    estimates, _ = sketch.estimate(*registers, left.sizes, right.sizes)
    similarity = shared / (shared + 2 * own)
    uncorrected = np.mean(np.equal(*registers))
    assert abs(estimates.mean() - similarity) < min(
        0.015, abs(uncorrected - similarity) / 2
    )


@pytest.mark.parametrize("own", [1, 5, 100])
def test_pairs_at_threshold_share_an_lsh_band(own):
    sketch = HyperMinHash()
    left, right = (
        sketch.band_keys(sketch.registers(s)) for s in random_pairs(6 * own, own, 3000)
    )
    assert (left == right).any(axis=1).all()
