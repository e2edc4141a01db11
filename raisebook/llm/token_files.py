"""Read and write token IDs packed into fixed-length sequences in Arrow IPC files.

Documents are concatenated in ascending `doc_id` order, across files sorted by name. Each row is
one sequence, with these columns:

- `input_ids`: a fixed-size list of unsigned integers, 16-bit if the vocabulary fits.
- `attention_mask`: a fixed-size list that is false for padding. Only the end of a file is padded.
- `document_end`: a fixed-size list that is true at each document's last token. The end-of-document
  (EOD) token alone is ambiguous, because it may also occur as a regular token.
- `doc_ids`: the IDs of the documents that end in this sequence.

Every batch in a file except the last has the same row count, so any sequence can be located
directly from its index and read zero-copy from a memory-mapped file.
"""

from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, xxhash64

from raisebook.llm.batches import (
    Batches,
    to_binary_array,
    sizes_to_offsets,
    split_by_text_size,
    map_batches,
)
from raisebook.llm.corpus import select_id_and_text
from raisebook.llm.encoding import shared_encoder
from raisebook.llm.task_files import committed, open_random_access, get_part_file_name
from raisebook.sources.folders import qualify_path, require_complete

SEQUENCE_LENGTH = 2048
SEQUENCES_PER_BATCH = 256

_BATCH_BYTES = 2**22
_MANIFEST_SCHEMA = "file string, n_sequences long, n_tokens long"


class _Stretch(NamedTuple):
    """A span of token IDs, its end-of-document mask, and the IDs of the documents ending in it."""

    ids: np.ndarray
    is_end: np.ndarray
    doc_ids: pa.Array

    def followed_by(self, other: "_Stretch") -> "_Stretch":
        return _Stretch(
            np.concatenate([self.ids, other.ids]),
            np.concatenate([self.is_end, other.is_end]),
            pa.concat_arrays([self.doc_ids, other.doc_ids]),
        )

    def cut(self, offset: int) -> tuple["_Stretch", "_Stretch"]:
        n_docs = np.count_nonzero(self.is_end[:offset])
        return (
            _Stretch(self.ids[:offset], self.is_end[:offset], self.doc_ids[:n_docs]),
            _Stretch(self.ids[offset:], self.is_end[offset:], self.doc_ids[n_docs:]),
        )


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    *,
    by_word: bool = False,
    sequence_length: int = SEQUENCE_LENGTH,
    sequences_per_batch: int = SEQUENCES_PER_BATCH,
) -> None:
    """Tokenize each document, append the EOD token `end_id`, and write packed sequences to `path`.

    Null or empty text produces only the EOD token. Rows with duplicate IDs, such as upsampled
    copies in a data mix, are all written, and null IDs sort first. `by_word` selects the much
    faster `WordEncoder`. The `manifest` table lists the files once all are complete; the write
    fails if a manifest already exists.
    """
    spark = documents.sparkSession
    folder = qualify_path(spark, path)
    tokenizer_bc = spark.sparkContext.broadcast(Path(tokenizer_file).read_text("utf-8"))
    max_token_id = max(shared_encoder(tokenizer_bc.value, by_word).largest_id(), end_id)
    token_dtype = np.uint16 if max_token_id < 2**16 else np.uint32

    def encode(batch: pa.RecordBatch) -> _Stretch:
        encoded = shared_encoder(tokenizer_bc.value, by_word).encode(batch["text"])
        end_offsets = encoded.offsets.to_numpy()[1:]
        ids = np.insert(
            encoded.flatten().to_numpy().astype(token_dtype), end_offsets, end_id
        )
        is_end = np.zeros(len(ids), bool)
        is_end[end_offsets + np.arange(len(end_offsets))] = True
        return _Stretch(ids, is_end, batch["doc_id"])

    def write_partition(batches: Batches) -> Batches:
        spans = map(encode, split_by_text_size(batches, _BATCH_BYTES))
        rechunked = _rechunk_tokens(spans, sequence_length * sequences_per_batch)
        yield from _write(
            (_build_sequence_batch(span, sequence_length) for span in rechunked), folder
        )

    sort_keys = ["doc_id", xxhash64("text")]
    sorted_df = (
        select_id_and_text(documents)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    map_batches(sorted_df, write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{folder}/manifest"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read token files as one row per document: `doc_id`, `start`, `n_tokens` and `ids`.

    `start` is the document's global token offset, excluding padding. `ids` holds its token IDs,
    including the EOD token, as little-endian unsigned 32-bit integers.
    """
    folder = qualify_path(spark, path)
    require_complete(spark, f"{folder}/manifest")
    manifest_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")

    def read_files(batches: Batches) -> Batches:
        for batch in batches:
            for entry in batch.to_pylist():
                with TokenFile(f"{folder}/{entry['file']}") as token_file:
                    yield from token_file.documents(entry["start"])

    # The manifest has only one row per write task, so an unpartitioned window is safe.
    file_window = Window.orderBy(F.length("file"), "file")
    files_df = manifest_df.select(
        "file",
        (F.sum("n_tokens").over(file_window) - col("n_tokens")).alias("start"),
        row_number().over(file_window).alias("number"),
    )
    partitioned_df = files_df.repartitionById(max(manifest_df.count(), 1), "number")
    return map_batches(
        partitioned_df, read_files, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenFile:
    """Random-access reader for the sequences in one token file, for use in training loops."""

    def __init__(self, location: str):
        self._source = open_random_access(location)
        self._reader = pa.ipc.open_file(self._source)
        self._batch_rows = self._reader.get_batch(0).num_rows
        last_index = self._reader.num_record_batches - 1
        self._rows = (
            last_index * self._batch_rows + self._reader.get_batch(last_index).num_rows
        )

    def __enter__(self) -> "TokenFile":
        return self

    def __exit__(self, *_: object) -> None:
        self._source.close()

    def __len__(self) -> int:
        return self._rows

    def __getitem__(self, index: int) -> dict[str, pa.Array]:
        """Return the columns of one sequence as zero-copy views."""
        batch_index, row_index = divmod(range(self._rows)[index], self._batch_rows)
        batch = self._reader.get_batch(batch_index)
        return {name: batch[name][row_index].values for name in batch.schema.names}

    def documents(self, start: int = 0) -> Batches:
        """Unpack the sequences into documents. `start` is the token count of all earlier files."""
        remainder = np.empty(0, "<u4")
        for batch_index in range(self._reader.num_record_batches):
            batch = self._reader.get_batch(batch_index)
            ids = np.concatenate(
                [remainder, batch["input_ids"].flatten().to_numpy()], dtype="<u4"
            )
            is_end = batch["document_end"].flatten().to_numpy(zero_copy_only=False)
            offsets = np.concatenate([[0], np.flatnonzero(is_end) + len(remainder) + 1])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_ids"].flatten(),
                    "start": start + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_binary_array(ids, offsets),
                }
            )
            remainder = ids[offsets[-1] :]
            start = start + offsets[-1]


def _rechunk_tokens(spans: Iterable[_Stretch], size: int) -> Iterator[_Stretch]:
    """Rechunk the input into spans of `size` tokens. Only the last may be shorter."""
    buffer = None
    for span in spans:
        buffer = buffer.followed_by(span) if buffer else span
        while len(buffer.ids) > size:
            full_span, buffer = buffer.cut(size)
            yield full_span
    if buffer:
        yield buffer


def _build_sequence_batch(span: _Stretch, length: int) -> pa.RecordBatch:
    def pad_and_split(values: np.ndarray) -> pa.Array:
        return pa.FixedSizeListArray.from_arrays(
            np.pad(values, (0, -len(values) % length)), length
        )

    input_ids = pad_and_split(span.ids)
    doc_counts = np.bincount(
        np.flatnonzero(span.is_end) // length, minlength=len(input_ids)
    )
    return pa.record_batch(
        {
            "input_ids": input_ids,
            "attention_mask": pad_and_split(np.ones(len(span.ids), bool)),
            "document_end": pad_and_split(span.is_end),
            "doc_ids": pa.ListArray.from_arrays(
                sizes_to_offsets(doc_counts), span.doc_ids
            ),
        }
    )


def _write(batches: Iterator[pa.RecordBatch], folder: str) -> Batches:
    """Write the task's part file and yield its manifest row, unless the partition is empty."""
    first_batch = next(batches, None)
    if first_batch is None:
        return
    name = get_part_file_name(".arrow")
    n_sequences = 0
    n_tokens = 0
    with committed(folder, name) as stream, pa.ipc.new_file(
        stream, first_batch.schema
    ) as writer:
        for batch in chain([first_batch], batches):
            writer.write_batch(batch)
            n_sequences += batch.num_rows
            n_tokens += batch["attention_mask"].flatten().true_count
    yield pa.record_batch(
        {"file": [name], "n_sequences": [n_sequences], "n_tokens": [n_tokens]}
    )
