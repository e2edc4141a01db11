"""Helpers for running NumPy code on executors over size-bounded Arrow batches."""

import os
from collections.abc import Callable, Iterable, Iterator
from functools import wraps
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

Batches = Iterable[pa.RecordBatch]

# Small enough that the arrays derived from one batch fit in the CPU cache.
TEXT_BYTES_PER_BATCH = 2**20

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 2**22

_LIBRARY_ROOT = str(Path(__file__).resolve().parents[2])


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run `mapInArrow` with this library on the workers' PYTHONPATH, even from a source checkout.

    Spark keeps several off-heap copies of each batch, so a small batch size is set unless the
    session already configures one.
    """
    if df.sparkSession.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        df.sparkSession.conf.set(_ARROW_BATCH_BYTES_CONF, _ARROW_BATCH_BYTES)
    environment = df.sparkSession.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if _LIBRARY_ROOT not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, _LIBRARY_ROOT])

    @wraps(func)
    def run_and_release_memory(batches: Batches) -> Batches:
        yield from func(batches)
        # Python workers are reused, and Arrow's allocator would otherwise retain this task's memory.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run_and_release_memory, schema)


def split_by_text_size(
    batches: Batches, max_bytes: int = TEXT_BYTES_PER_BATCH
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most `max_bytes` of `text`, plus one more row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy() + 1
        for row_slice in slice_by_weight(sizes, max_bytes):
            yield batch[row_slice]


def rebatch_by_group(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by the integer column `key` so that no group spans two batches."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (buffered and buffered[0][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def slice_by_weight(weights: np.ndarray, limit: int) -> list[slice]:
    """Return consecutive slices whose total weight, excluding the last element, is below `limit`."""
    return find_run_slices(sizes_to_offsets(weights)[:-1] // limit)


def find_run_slices(keys: np.ndarray) -> list[slice]:
    """Return one slice per run of consecutive equal keys."""
    boundaries = [*np.flatnonzero(run_start_mask(keys)).tolist(), len(keys)]
    return [slice(start, stop) for start, stop in pairwise(boundaries)]


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and each row where any column differs from the previous row."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the sizes of consecutive segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each (start, size) pair."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum `values` per segment. `offsets` must span all of `values`; empty segments sum to 0."""
    non_empty = np.flatnonzero(np.diff(offsets))
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty])
    return sums


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array with one element per segment of `values`."""
    values = np.ascontiguousarray(values)
    row_bytes = values.itemsize * int(np.prod(values.shape[1:]))
    offsets_buffer = pa.array(np.asarray(offsets) * row_bytes, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(values.reshape(-1).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def from_binary_array(blobs: pa.Array, dtype: np.typing.DTypeLike) -> np.ndarray:
    """Decode the values packed in `blobs` into one flat array of `dtype`."""
    return np.frombuffer(b"".join(blobs.to_numpy(zero_copy_only=False)), dtype)
