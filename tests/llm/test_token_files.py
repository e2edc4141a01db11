import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from raisebook.errors import MissingInputError
from raisebook.llm.encoding import TextEncoder, WordEncoder
from raisebook.llm.token_files import TokenFile, read_token_files, write_token_files
from tests.llm.support import corpus, random_words

TEXT_FRAGMENTS = [
    *"abZ.,'s1 \t\n\x0b\x1c\x00\xa0\x85́İΣß😀",
    "<|endoftext|>",
    "the",
    "ing",
]


def tokenizer_file(name="word_bpe_49k.json"):
    return Path(os.environ["TOKENIZER_DIR"]) / name


@pytest.fixture(scope="module")
def encoders():
    tokenizer_json = tokenizer_file().read_text("utf-8")
    return TextEncoder(tokenizer_json), WordEncoder(tokenizer_json)


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), max_size=5))
def test_cached_word_encoding_matches_full_text_encoding(encoders, texts):
    expected, actual = (
        encoder.encode(pa.array(texts, pa.string()).cast(pa.binary()))
        for encoder in encoders
    )
    assert actual.to_pylist() == expected.to_pylist()


def test_cache_eviction_does_not_change_token_ids(encoders, monkeypatch):
    monkeypatch.setattr("raisebook.llm.encoding.REMEMBERED_BYTES", 3000)
    for seed in range(8):
        texts = pa.array([" ".join(random_words(seed, 40, vocabulary=300)).encode()])
        assert encoders[1].encode(texts).equals(encoders[0].encode(texts))


def test_word_encoder_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="between words"):
        WordEncoder(tokenizer_file("byte_bpe_50k.json").read_text("utf-8"))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("name", "by_word", "end_id"),
    [("word_bpe_49k.json", True, 1), ("byte_bpe_50k.json", False, 70_000)],
)
def test_token_files_round_trip(spark, tmp_path, name, by_word, end_id):
    rows = [(None, "first"), (-5, None), (0, ""), (1, '"§ has the end id')] + [
        (2, "twice")
    ] * 2
    rows += [(n, " ".join(random_words(n, n % 9))) for n in range(3, 60)] + [
        (99, "long text " * 3000)
    ]
    output_dir = tmp_path / "token files"
    tokenizer_path = str(tokenizer_file(name))
    size_options = {"sequence_length": 16, "sequences_per_batch": 3}
    write_token_files(
        corpus(spark, rows),
        str(output_dir),
        tokenizer_path,
        end_id,
        by_word=by_word,
        **size_options,
    )

    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = []
    token_stream = []
    for doc_id, text in rows:
        token_ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            end_id,
        ]
        expected.append(
            (
                doc_id,
                len(token_stream),
                len(token_ids),
                np.array(token_ids, "<u4").tobytes(),
            )
        )
        token_stream += token_ids
    actual = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    assert [tuple(row) for row in actual] == expected

    unpadded_ids = []
    part_files = sorted(output_dir.glob("*.arrow"))
    for part_file in part_files:
        with TokenFile(str(part_file)) as sequences:
            for sequence in sequences:
                assert len(sequence["input_ids"]) == 16
                assert sequence["document_end"].true_count == len(sequence["doc_ids"])
                unpadded_ids += (
                    sequence["input_ids"].filter(sequence["attention_mask"]).to_pylist()
                )
    assert unpadded_ids == token_stream and len(part_files) > 1


def test_sequence_read_is_zero_copy(spark, tmp_path):
    documents = corpus(spark, {1: "word " * 600_000})
    write_token_files(documents, str(tmp_path), str(tokenizer_file()), 1)
    (part_file,) = tmp_path.glob("*.arrow")
    with TokenFile(str(part_file)) as sequences:
        allocated_before = pa.total_allocated_bytes()
        last_sequence = sequences[-1]
        assert (
            last_sequence["input_ids"].to_numpy(zero_copy_only=True).dtype == np.uint16
        )
        assert pa.total_allocated_bytes() <= allocated_before
        assert (
            len(sequences) - 1,
            last_sequence["attention_mask"].true_count,
        ) == divmod(600_001, 2048)


def test_read_distinguishes_empty_table_from_incomplete_output(spark, tmp_path):
    with pytest.raises(MissingInputError):
        read_token_files(spark, str(tmp_path))
    write_token_files(corpus(spark, {}), str(tmp_path), str(tokenizer_file()), 1)
    assert read_token_files(spark, str(tmp_path)).collect() == []
