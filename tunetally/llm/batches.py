"""Helpers for processing Arrow batches in Python: row-wise UDFs and vectorized word hashing."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_SLICE_BYTES = 3 * 2**20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def make_row_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on each row. Integer arrays are passed as NumPy arrays.

    Rows are transferred in Arrow batches but converted to Python objects one at a time.
    """
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def iter_values(column: pa.Array) -> Iterator:
        if pa.types.is_list(column.type) and pa.types.is_integer(
            column.type.value_type
        ):
            return (value.values.to_numpy() for value in column)
        return (value.as_py() for value in column)

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(list(map(func, *map(iter_values, columns))), arrow_type)

    return F.arrow_udf(apply, data_type)


def split_text_batches(
    batches: Iterable[pa.RecordBatch], size: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about ``size`` bytes of ``text`` to bound worker memory."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        starts = find_run_starts(np.cumsum(lengths) // (size or _SLICE_BYTES))
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hash of each word, in order, and the index of the text containing it."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    is_word = pc.binary_length(words).to_numpy() > 0
    return (
        hashes[encoded.indices.to_numpy()[is_word]],
        pc.list_parent_indices(word_lists).to_numpy()[is_word],
    )


def hash_windows(
    word_hashes: np.ndarray, doc_indices: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and start index of each sliding window of ``width`` words that lies within one document."""
    num_windows = max(len(word_hashes) - width + 1, 0)
    hashes = np.zeros(num_windows, np.uint64)
    for offset in range(width):
        hashes += word_hashes[offset : offset + num_windows]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    starts = np.flatnonzero(doc_indices[:num_windows] == doc_indices[width - 1 :])
    return hashes[starts], starts
