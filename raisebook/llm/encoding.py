"""Token ids for batches of texts, from a tokenizer of the `tokenizers` library."""

import os
from dataclasses import replace
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from raisebook.llm.words import WHITESPACE_TABLE, Words

# About 50 MB. Words beyond this are encoded again when they return, which costs only time.
REMEMBERED_BYTES = 3 * 2**24

_TEXTS_PER_CALL = 4096
_PROBE_TEXT = "It's  a test,\tof 12 words...\nNaïve, (quoted) end. ".encode()


class TextEncoder:
    """Encodes every text by itself, whole and without special tokens."""

    def __init__(self, definition: str):
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def largest_id(self) -> int:
        return max(self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each binary text."""
        parts = [pa.array([], pa.list_(pa.uint32()))]
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            raw = texts[start : start + _TEXTS_PER_CALL].to_numpy(zero_copy_only=False)
            strings = [text.decode(errors="replace") for text in raw]
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            parts.append(
                pa.array([encoding.ids for encoding in encodings], parts[0].type)
            )
        return pa.concat_arrays(parts)


class WordEncoder(TextEncoder):
    """Hands each distinct word to the tokenizer only once, and remembers its ids.

    This gives the same ids as `TextEncoder` for tokenizers that drop white space and never join a
    letter with the punctuation after it. Others are refused, as far as a probe can tell.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        self._words = pa.array([], pa.binary())
        self._ids = super().encode(self._words)
        if not self.encode(pa.array([_PROBE_TEXT])).equals(
            super().encode(pa.array([_PROBE_TEXT]))
        ):
            raise ValueError("this tokenizer's ids depend on what lies between words")

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words = _split_trailing_punctuation(Words.of(texts, WHITESPACE_TABLE))
        coded = words.spelled().dictionary_encode()
        per_word = self._ids_of(coded.dictionary).take(coded.indices)
        return pa.ListArray.from_arrays(
            per_word.offsets.take(words.bounds), per_word.values
        )

    def _ids_of(self, distinct: pa.Array) -> pa.ListArray:
        # The hash table is built on the batch's words, which are far fewer than those remembered.
        wanted = pc.index_in(self._words, distinct)
        places = np.full(len(distinct), -1)
        places[wanted.drop_null().to_numpy()] = pc.indices_nonzero(
            wanted.is_valid()
        ).to_numpy()
        unknown = np.flatnonzero(places < 0)
        places[unknown] = len(self._words) + np.arange(len(unknown))
        new_words = distinct.take(unknown)
        ids = pa.concat_arrays([self._ids, super().encode(new_words)])
        if self._words.nbytes + new_words.nbytes + ids.nbytes <= REMEMBERED_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        else:
            self._words, self._ids = distinct, ids.take(places)
        return ids.take(places)


@lru_cache(maxsize=1)
def shared_encoder(definition: str, by_word: bool) -> TextEncoder:
    """One encoder per Python process, so that successive tasks share what it remembers."""
    return WordEncoder(definition) if by_word else TextEncoder(definition)


def _split_trailing_punctuation(words: Words) -> Words:
    """Make a word of each final stop or comma after a letter, which leaves fewer distinct words."""
    last = words.data[words.ends - 1]
    before = words.data[words.ends - 2]
    is_stop = (last == ord(".")) | (last == ord(","))
    cut = np.flatnonzero(is_stop & (before >= ord("a")) & (before <= ord("z")))
    at = words.ends[cut] - 1
    return replace(
        words,
        starts=np.insert(words.starts, cut + 1, at),
        ends=np.insert(words.ends, cut, at),
        bounds=words.bounds + np.searchsorted(cut, words.bounds),
    )
