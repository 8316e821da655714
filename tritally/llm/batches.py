"""Helpers for processing a task's Arrow batches in chunks of bounded size."""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import SparkSession

from tritally.functions.arrays import sizes_to_offsets, run_offsets

Batches = Iterable[pa.RecordBatch]

# Approximate bytes of text per chunk, small enough to keep per-byte arrays in the CPU cache.
CHUNK_BYTES = 1 << 20

BATCH_BYTES_OPTION = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 3 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to ``BATCH_BYTES``, unless a limit is already configured.

    By default a batch holds tens of megabytes of text, and the JVM and the Python worker each keep
    several copies of it. The option is left set because Spark only reads it at execution time.
    """
    if spark.conf.get(BATCH_BYTES_OPTION, None) is None:
        spark.conf.set(BATCH_BYTES_OPTION, BATCH_BYTES)


def _iter_releasing_memory(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield each batch, then release the freed memory that Arrow's allocator would retain."""
    for batch in batches:
        yield batch
        pa.default_memory_pool().release_unused()


def chunks(
    batches: Batches, column: str, size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices with at most ``size`` bytes of a text column, plus the rest of the last row."""
    for batch in _iter_releasing_memory(batches):
        byte_offsets = sizes_to_offsets(pc.binary_length(batch[column]).to_numpy())[:-1]
        for start, stop in pairwise(run_offsets(byte_offsets // size)):
            yield batch.slice(start, stop - start)


def gathered(batches: Batches, size: int) -> Iterator[pa.RecordBatch]:
    """Coalesce consecutive batches until they reach ``size`` bytes."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= size:
            combined = pa.concat_batches(buffer)
            buffer = []
            buffered_bytes = 0
            yield combined
    if buffer:
        yield pa.concat_batches(buffer)


def iter_sorted_groups(
    batches: Batches, *keys: str
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Yield an iterator of slices per group. Rows must be sorted by non-null integer keys."""

    def iter_keyed_slices() -> Iterator[tuple[list, pa.RecordBatch]]:
        for batch in _iter_releasing_memory(batches):
            columns = [batch[key].to_numpy() for key in keys]
            for start, stop in pairwise(run_offsets(*columns)):
                yield [column[start] for column in columns], batch.slice(
                    start, stop - start
                )

    for _, slices in groupby(iter_keyed_slices(), itemgetter(0)):
        yield map(itemgetter(1), slices)


def rebatch_by_key(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by an integer key so that no key spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        last_key_start = run_offsets(rows[key].to_numpy())[-2]
        pending = [rows.slice(last_key_start)]
        if last_key_start:
            yield rows.slice(0, last_key_start)
    yield from pending


def flatten_strings(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings and the offsets of each string."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[values.offset :][: len(values) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split an array at ``offsets`` and return each slice as a binary value."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert lists of ``width`` numbers to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), width)


def to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a list array with one list per row."""
    num_rows, width = matrix.shape
    return pa.ListArray.from_arrays(np.arange(num_rows + 1) * width, matrix.ravel())


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, deterministic across tasks."""
    byte_strings = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


class Terms(NamedTuple):
    """Dictionary-encoded words or lines. Text ``i`` has ``codes[bounds[i]:bounds[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_lists(cls, lists: pa.Array) -> "Terms":
        """Encode one list of strings per text, dropping empty strings."""
        terms = lists.flatten()
        is_empty = pc.binary_length(terms).to_numpy() == 0
        offsets = sizes_to_offsets(pc.list_value_length(lists).to_numpy())
        offsets -= np.searchsorted(np.flatnonzero(is_empty), offsets)
        encoded = terms.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy()[~is_empty], offsets)

    @classmethod
    def words(cls, texts: pa.Array) -> "Terms":
        """Tokenize texts on ASCII whitespace."""
        return cls.of_lists(pc.ascii_split_whitespace(texts))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each term occurrence, deterministic across tasks."""
        return hash_strings(self.vocabulary)[self.codes]

    def lengths(self) -> np.ndarray:
        """Return the byte length of each term occurrence."""
        return pc.binary_length(self.vocabulary).to_numpy()[self.codes]
