"""NumPy and Arrow helpers for processing batches on executors."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

_TARGET_BATCH_BYTES = 1 << 21
_ROWS_PER_SLICE = 256

BatchFunction = Callable[[pa.Array], pa.Array]


def map_texts(
    texts: Column, make_batch_fn: Callable[[], BatchFunction], result_type: str
) -> Column:
    """Apply a batch function to a column of non-null texts, in chunks of about 2 MB that never split a text.

    Each task calls `make_batch_fn` once, so the returned function can reuse lookup tables and caches across calls.
    """

    @F.arrow_udf(result_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = make_batch_fn()
        for batch in batches:
            _, offsets = unpack_binary(batch)
            for start, end in pairwise(run_bounds(offsets[:-1] // _TARGET_BATCH_BYTES)):
                yield batch_fn(batch[start:end])

    return apply(texts)


def batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of record batches as Python tuples, materializing only a small slice at a time."""
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_SLICE):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, _ROWS_PER_SLICE).columns
                )
            )


def rows_to_batches(
    rows: Iterable[tuple],
    fields: Mapping[str, pa.DataType],
    size_fn: Callable[[tuple], int],
) -> Iterator[pa.RecordBatch]:
    """Group rows into batches of about 2 MB, using `size_fn` for the bytes per row. Inverse of `batches_to_rows`."""
    buffered_rows, n_bytes = [], 0
    for row in rows:
        buffered_rows.append(row)
        n_bytes += size_fn(row)
        if n_bytes >= _TARGET_BATCH_BYTES:
            yield pa.RecordBatch.from_struct_array(
                pa.array(buffered_rows, pa.struct(fields))
            )
            buffered_rows, n_bytes = [], 0
    yield pa.RecordBatch.from_struct_array(pa.array(buffered_rows, pa.struct(fields)))


def unpack_binary(
    values: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the data of a string or binary array as a flat NumPy array, plus the n + 1 offsets of its values."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, values.offset * 8)
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return data, (offsets - offsets[0]) // data.itemsize


def pack_binary(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from the slices of `data` between consecutive offsets. Inverse of `unpack_binary`."""
    buffers = [
        None,
        pa.py_buffer((offsets * data.itemsize).astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split texts on ASCII whitespace. Return each word's row index and id, and the dictionary of distinct words."""
    token_lists = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(token_lists.flatten(), "")
    words = token_lists.flatten().filter(is_word).dictionary_encode()
    row_indices = token_lists.value_parent_indices().filter(is_word)
    return (
        row_indices.to_numpy(),
        words.indices.to_numpy().astype(np.int64),
        words.dictionary,
    )


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and for rows that differ from the previous row in any column."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal rows."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of n consecutive segments to n + 1 offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent row index of each element, given the row offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 finalizer."""
    hashes = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes ^= hashes >> shift
        hashes *= multiplier
    return hashes ^ (hashes >> 31)
