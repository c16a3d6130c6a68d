"""Hash bucketing for shuffling one entry per word of a corpus.

Storing each entry as a Spark row would take several times the size of the text. Instead, each slice of documents packs
its entries into one row of arrays per bucket. The bucket count scales with corpus size, so bucket size stays roughly
constant.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunetally.llm.batches import find_run_starts
from tunetally.session import shuffle_partitions

BUCKET = "bucket"

_TEXT_BYTES_PER_BUCKET = 4 * 2**20
_PORTION_BYTES = 24 * 2**20


def estimate_num_buckets(texts: DataFrame) -> int:
    """Estimate the bucket count from the total size of the ``text`` column."""
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(
        total_bytes // _TEXT_BYTES_PER_BUCKET, shuffle_partitions(texts.sparkSession)
    )


def assign_buckets(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Assign each 64-bit hash to a bucket using only its upper 32 bits."""
    return ((hashes.view(np.uint64) >> np.uint64(32)) % np.uint64(buckets)).astype(
        np.min_scalar_type(buckets)
    )


def pack_buckets(entries: pa.RecordBatch, buckets: np.ndarray) -> pa.RecordBatch:
    """Pack entries into one row per bucket, with one array per column. Order is preserved so ID runs compress well."""
    order = np.argsort(buckets, kind="stable")
    starts = find_run_starts(buckets[order])
    offsets = pa.array(np.append(starts, len(order)), pa.int32())
    arrays = [
        pa.ListArray.from_arrays(offsets, column.take(order))
        for column in entries.columns
    ]
    return pa.record_batch(
        [pa.array(buckets[order[starts]], pa.int64()), *arrays],
        [BUCKET, *entries.column_names],
    )


def unpack_bucket(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, pa.Array]]:
    """Yield a bucket's flattened columns in size-bounded chunks. Only a bucket with a hot key yields more than one."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch.drop_columns(BUCKET))
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _PORTION_BYTES:
            yield _flatten_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield _flatten_batches(buffer)


def _flatten_batches(batches: list[pa.RecordBatch]) -> dict[str, pa.Array]:
    return {
        name: pa.concat_arrays([batch[name].flatten() for batch in batches])
        for name in batches[0].column_names
    }
