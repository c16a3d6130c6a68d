"""Byte-level byte-pair encoding (BPE) and decoding.

Each text is split into overlapping chunks that are pre-tokenized independently. A chunk's leading boundaries may be
wrong, but once one matches a boundary of the preceding text the rest are correct, so the chunks are joined at that
point. BPE merges are then applied to each pre-token independently.
"""

import base64
import os
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import accumulate, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from tunetally.llm.batches import make_row_udf, split_text_batches
from tunetally.llm.expressions import let, or_empty
from tunetally.llm.merges import MAX_VOCAB_SIZE, BpeMerger
from tunetally.llm.pretokens import pretoken_start_mask, piece_end, piece_lengths
from tunetally.llm.tables import ROW, unnest_columns

DEFAULT_RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# Boundaries this close to the end of a chunk may depend on the following text, e.g. when a contraction is split.
_UNSTABLE_TAIL_CHARS = 3
# Intermediate arrays are many times larger than the input text, so process it in small slices.
_SLICE_BYTES = 2**20
_DECODE_BATCH_SIZE = 128


def load_ranks(path: str | None = None) -> dict[bytes, int]:
    """Load the token-to-ID mapping from a rank file. Defaults to the multilingual file in TOKENIZER_DIR."""
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE), "rb"
    ) as rank_file:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, rank_file)
        }


def encode(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    chunk_chars: int = 16_384,
    overlap: int = 128,
) -> DataFrame:
    """Replace the ``text`` column with ``token_ids``. There are no special tokens, and chunking never affects the IDs.

    Chunks have a stride of ``chunk_chars`` and overlap by ``overlap`` characters. They are distributed across the
    cluster; single-chunk texts are encoded without a shuffle. Null or empty text produces no tokens. All rows are
    preserved, including duplicates, regardless of the values in their other columns.
    """
    if not 0 <= overlap <= chunk_chars or chunk_chars < 1:
        raise ValueError(
            "Chunks must have a positive length, and overlap by at most that length"
        )
    merger = BpeMerger(_validate_ranks(ranks))
    nested_docs = docs.select(
        F.struct("*").withField("text", F.lit("")).alias(ROW),
        or_empty("text").alias("text"),
    )
    schema = StructType(
        [nested_docs.schema[ROW], StructField("token_ids", ArrayType(IntegerType()))]
    )

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, _SLICE_BYTES):
            yield pa.record_batch(
                [batch[ROW], _token_ids(batch, merger, chunk_chars)], schema.names
            )

    is_single_chunk = F.length("text") <= chunk_chars
    short_docs = nested_docs.where(is_single_chunk).withColumn(
        "chunks", F.lit(None).cast("array<array<int>>")
    )
    long_docs = _split_in_chunks(
        nested_docs.where(~is_single_chunk), chunk_chars, overlap
    )
    encoded = short_docs.unionByName(long_docs).mapInArrow(encode_batches, schema)
    return unnest_columns(encoded, token_ids=F.col("token_ids")).drop("text")


def decode(encoded: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Add a ``decoded`` column with the concatenated bytes of the tokens in ``token_ids``.

    The result is binary because a token sequence may end mid-character. It is null if the array is null or contains
    a null or unknown ID.
    """
    id_to_token = {rank: token for token, rank in _validate_ranks(ranks).items()}
    tokens = pa.array(map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary())

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten()
        valid_ids = pc.if_else(
            pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens))), ids, None
        )
        offsets = pa.array(
            np.append(0, np.cumsum(id_lists.value_lengths().fill_null(0))), pa.int32()
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(
                offsets, tokens.take(valid_ids), mask=id_lists.is_null()
            ),
            b"",
        )

    @F.arrow_udf("binary")
    def decode_lists(id_lists: pa.Array) -> pa.Array:
        starts = range(0, len(id_lists) or 1, _DECODE_BATCH_SIZE)
        return pa.concat_arrays(
            [
                decode_batch(id_lists.slice(start, _DECODE_BATCH_SIZE))
                for start in starts
            ]
        )

    return encoded.withColumn("decoded", decode_lists("token_ids"))


def merge_chunk_boundaries(
    text: str, chunks: Iterable[Sequence[int]], chunk_chars: int
) -> Iterator[int]:
    """Yield the pre-token boundaries of the full text, given the pre-token lengths of each chunk.

    If adjacent chunks share no boundary, e.g. when a word is longer than the overlap, pre-tokenization resumes from
    the last confirmed boundary until it realigns with a later chunk.
    """
    position = 0
    yield position
    for chunk_index, lengths in enumerate(chunks):
        boundaries = list(accumulate(lengths, initial=chunk_index * chunk_chars))
        if boundaries[-1] < len(text):
            del boundaries[
                bisect_right(boundaries, boundaries[-1] - _UNSTABLE_TAIL_CHARS) :
            ]
        while (boundary_index := bisect_left(boundaries, position)) < len(boundaries):
            if boundaries[boundary_index] == position:
                yield from boundaries[boundary_index + 1 :]
                position = boundaries[-1]
                break
            position = piece_end(text, position)
            yield position


def _validate_ranks(ranks: Mapping[bytes, int]) -> dict[bytes, int]:
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "A byte-level vocabulary needs a token for each of the 256 bytes"
        )
    if max(len(ranks) - 1, *ranks.values()) >= MAX_VOCAB_SIZE:
        raise ValueError(
            f"A vocabulary goes to every executor, so it may have at most {MAX_VOCAB_SIZE} ids"
        )
    return dict(ranks)


def _split_in_chunks(texts: DataFrame, chunk_chars: int, overlap: int) -> DataFrame:
    """Add ``chunks``, each chunk's pre-token lengths. Duplicates are collapsed before the shuffle and restored after."""

    def add_overlap(parts: Column) -> Column:
        return F.transform(
            parts,
            lambda part, i: F.concat(
                part, F.left(or_empty(F.get(parts, i + 1)), F.lit(overlap))
            ),
        )

    parts = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{chunk_chars}}}+"), 0)
    chunks = (
        texts.withColumn("digest", F.sha2("text", 256))
        .select(
            ROW,
            "digest",
            F.posexplode(let(parts, add_overlap)).alias("number", "chunk"),
        )
        .groupBy(ROW, "digest", "number", "chunk")
        .agg(F.count("*").alias("copies"))
        .withColumn("lengths", make_row_udf(piece_lengths, "array<int>")("chunk"))
    )
    chunk_struct = F.struct(
        "number", F.left("chunk", F.lit(chunk_chars)).alias("part"), "lengths"
    )
    reassembled = chunks.groupBy(ROW, "digest", "copies").agg(
        F.sort_array(F.collect_list(chunk_struct)).alias("chunks")
    )
    replicated = reassembled.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    )
    return replicated.select(
        ROW,
        F.array_join("chunks.part", "").alias("text"),
        F.col("chunks.lengths").alias("chunks"),
    )


def _token_ids(batch: pa.RecordBatch, merger: BpeMerger, chunk_chars: int) -> pa.Array:
    texts = batch["text"].to_pylist()
    starts = np.flatnonzero(
        _build_pretoken_start_mask(texts, batch["chunks"], chunk_chars)
    )
    data = "".join(texts).encode()
    is_continuation = np.frombuffer(data, np.uint8) & 0xC0 == 0x80
    byte_offsets = np.append(np.flatnonzero(~is_continuation)[starts], len(data))
    pretokens = pa.Array.from_buffers(
        pa.large_binary(),
        len(starts),
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)],
    )
    ids, token_counts = merger.encode(pretokens)
    doc_offsets = np.searchsorted(starts, np.cumsum([0, *map(len, texts)]))
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, token_counts.cumsum())[doc_offsets], pa.int32()), ids
    )


def _build_pretoken_start_mask(
    texts: Sequence[str], chunks: pa.ListArray, chunk_chars: int
) -> np.ndarray:
    """Flag the characters that start a pre-token. Merge boundaries for chunked texts and pre-tokenize the rest."""
    text_lengths = np.array([len(text) for text in texts])
    is_unchunked = np.array(chunks.is_null())
    mask = np.zeros(text_lengths.sum(), bool)
    offsets = text_lengths.cumsum() - text_lengths
    mask[np.repeat(is_unchunked, text_lengths)] = pretoken_start_mask(
        list(compress(texts, is_unchunked))
    )
    for row in np.flatnonzero(~is_unchunked):
        lengths = (chunk.values.to_numpy().tolist() for chunk in chunks[row])
        mask[
            offsets[row]
            + np.fromiter(
                merge_chunk_boundaries(texts[row], lengths, chunk_chars), np.int64
            )[:-1]
        ] = True
    return mask
