"""Passage-level deduplication against earlier documents, using relative Lempel-Ziv parsing.

Each document is split into blocks of words, and each block is indexed by the hashes of all its windows. The index
links a block to earlier blocks that together cover all of its repeated windows; no other block could add to its
duplicate spans. The block is then parsed greedily against each linked reference block, comparing words rather than
hashes, and the long factors become the duplicate spans.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunetally.llm.batches import (
    hash_windows,
    hash_words,
    make_row_udf,
    find_run_starts,
    split_text_batches,
)
from tunetally.llm.buckets import (
    BUCKET,
    assign_buckets,
    estimate_num_buckets,
    pack_buckets,
    unpack_bucket,
)
from tunetally.llm.expressions import words
from tunetally.llm.tables import ROW, nest_columns, unnest_columns, stored
from tunetally.operators.joins import lookup_join

_LINK_ARROW_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "block": pa.int32(),
        "earlier_id": pa.int64(),
        "earlier_block": pa.int32(),
    }
)
_LINK_SCHEMA = "doc_id bigint, block int, earlier_id bigint, earlier_block int"
_PACKED_BUCKET_SCHEMA = f"{BUCKET} bigint, hash array<bigint>, doc_id array<bigint>, block array<int>, links array<struct<{_LINK_SCHEMA}>>"
_PARSE_RESULT_SCHEMA = """text string, n_words bigint, n_removed bigint,
    duplicate_spans array<struct<start: bigint, end: bigint, earlier_id: bigint, earlier_start: bigint>>"""
_WORD_AND_SPACE_PATTERN = re.compile(r"\S+\s*", re.ASCII)


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 13, block_words: int = 128
) -> DataFrame:
    """Remove passages of at least ``min_words`` words from ``text`` if they also occur under a smaller ``doc_id``.

    Passages are matched against the original input, so the earliest document keeps a passage and all later ones lose
    it. Repeats within a document are kept. Adds ``n_words``, ``n_removed`` and ``duplicate_spans``: the removed word
    ranges (end exclusive), each with an earlier document and the word offset of the match there. A word is removed with
    its trailing whitespace. A hash collision never removes a word, but can cause a duplicate window to be missed, with
    probability (total windows) / 2^64.

    All rows are returned. A null text stays null and has zero words. Rows that share an id are not matched against each
    other, and rows with a null id are not matched at all. Long texts are parsed in full, block by block.
    """
    if min_words < 1 or not 1 <= block_words <= 2**20 - min_words:
        raise ValueError(
            "Passages and blocks need at least one word, and together at most 2^20"
        )
    texts = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").alias("text")
    ).dropna()
    links = stored(_link_blocks(texts, min_words, block_words))
    references = _collect_references(texts, links, min_words, block_words)
    rows = lookup_join(
        nest_columns(docs, doc_id=F.col("doc_id")), references, "doc_id", "left"
    )
    parsed = make_row_udf(
        partial(_remove_duplicate_spans, min_words=min_words, block_words=block_words),
        _PARSE_RESULT_SCHEMA,
    )(f"{ROW}.text", "references")
    return unnest_columns(
        rows,
        **{
            name: parsed[name]
            for name in ("text", "n_words", "n_removed", "duplicate_spans")
        },
    )


def find_long_factors(
    target: Sequence, reference: Sequence, min_words: int
) -> Iterator[tuple[int, int, int]]:
    """Parse ``target`` greedily, yielding (start, end, reference start) for factors of at least ``min_words`` words.

    A greedy factor may end inside another long match and leave a remainder that is too short to qualify. Windows that
    cross the end of a factor are therefore checked as well, so factors may overlap by less than one window.
    """
    # Encode each distinct word as one character so that substring search can do the matching.
    word_to_char = {word: chr(code) for code, word in enumerate(reference, start=1)}
    ref_text = "".join(map(word_to_char.get, reference))
    text = "".join([word_to_char.get(word, "\0") for word in target])
    start = 0
    while start + min_words <= len(text):
        end = start + min_words
        ref_start = ref_text.find(text[start:end])
        if ref_start < 0:
            start = max(start, text.rfind("\0", start, end)) + 1
            continue
        step = 1 << (len(text) - end).bit_length()
        while step := step // 2:
            if (
                end + step <= len(text)
                and (match_start := ref_text.find(text[start : end + step], ref_start))
                >= 0
            ):
                ref_start, end = match_start, end + step
        yield start, end, ref_start
        start = end - min_words + 1


def _link_blocks(texts: DataFrame, min_words: int, block_words: int) -> DataFrame:
    """For each window that occurs in an earlier document, link its block to one earlier block containing it.

    Windows are first deduplicated within each batch, and only the entries of the earliest document are shuffled. This
    limits skew: a passage found in a third of all documents costs one entry per batch, and its links are spread over
    many targets.
    """
    num_buckets = estimate_num_buckets(texts)

    def index_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            entries, links = _deduplicate_entries(
                _build_window_entries(batch, min_words, block_words)
            )
            packed_batch = pack_buckets(
                entries, assign_buckets(entries["hash"].to_numpy(), num_buckets)
            )
            # Pass the map-side links through the shuffle, spread evenly across the packed rows.
            offsets = np.linspace(0, len(links), len(packed_batch) + 1).astype(np.int32)
            yield packed_batch.append_column(
                "links", pa.ListArray.from_arrays(offsets, links.to_struct_array())
            )

    def deduplicate_bucket(
        packed_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        earliest_entries = []
        for chunk in unpack_bucket(packed_batches):
            map_side_links = pa.RecordBatch.from_struct_array(chunk.pop("links"))
            entries, links = _deduplicate_entries(
                pa.concat_batches([*earliest_entries, pa.record_batch(chunk)])
            )
            earliest_entries = [entries]
            yield from (map_side_links, links)

    # Sort so that a retried task produces the same batches.
    packed = texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        index_windows, _PACKED_BUCKET_SCHEMA
    )
    links = packed.groupBy(BUCKET).applyInArrow(deduplicate_bucket, _LINK_SCHEMA)
    # A link's target block may differ between task attempts, so send all links of a block to one partition.
    return links.repartition("doc_id", "block").distinct()


def _build_window_entries(
    batch: pa.RecordBatch, min_words: int, block_words: int
) -> pa.RecordBatch:
    word_hashes, row_indices = hash_words(batch["text"])
    hashes, starts = hash_windows(word_hashes, row_indices, min_words)
    rows = row_indices[starts]
    doc_offsets = np.searchsorted(row_indices, np.arange(len(batch)))
    blocks = ((starts - doc_offsets[rows]) // block_words).astype(np.int32)
    return pa.record_batch(
        {
            "hash": hashes.view(np.int64),
            "doc_id": batch["doc_id"].to_numpy()[rows],
            "block": blocks,
        }
    )


def _deduplicate_entries(
    entries: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return the earliest document's entries for each hash, and the distinct links that replace the other entries."""
    hashes, ids, blocks = (column.to_numpy() for column in entries.columns)
    order = np.argsort(hashes)
    sizes = np.diff(find_run_starts(hashes[order]), append=len(order))
    duplicate_rows = order[np.repeat(sizes > 1, sizes)]
    sizes = sizes[sizes > 1]
    ids, blocks, starts = (
        ids[duplicate_rows],
        blocks[duplicate_rows],
        np.cumsum(sizes) - sizes,
    )
    first_ids = np.repeat(np.minimum.reduceat(ids, starts), sizes)
    is_later = ids > first_ids
    first_blocks = np.repeat(
        np.maximum.reduceat(np.where(is_later, -1, blocks), starts), sizes
    )
    links = pa.table(
        [column[is_later] for column in (ids, blocks, first_ids, first_blocks)],
        _LINK_ARROW_SCHEMA,
    )
    links = links.group_by(_LINK_ARROW_SCHEMA.names, use_threads=False).aggregate([])
    keep_mask = np.ones(len(entries), bool)
    keep_mask[duplicate_rows[is_later]] = False
    return entries.filter(keep_mask), pa.record_batch(
        [column.combine_chunks() for column in links.columns], _LINK_ARROW_SCHEMA
    )


def _collect_references(
    texts: DataFrame, links: DataFrame, min_words: int, block_words: int
) -> DataFrame:
    """Collect the words of the reference blocks for each linked document, at most one block per window."""
    join_key = F.concat_ws(":", "earlier_id", "earlier_block").alias("key")
    referenced_blocks = links.select("earlier_id", "earlier_block").distinct()
    referenced_blocks = referenced_blocks.groupBy("earlier_id").agg(
        F.collect_list("earlier_block").alias("blocks")
    )
    # Each block overlaps the next, so that it fully contains every window that starts in it.
    block = F.slice(
        "words", F.col("earlier_block") * block_words + 1, block_words + min_words - 1
    )
    blocks = (
        lookup_join(texts.toDF("earlier_id", "text"), referenced_blocks, "earlier_id")
        .select("earlier_id", "blocks", words("text").alias("words"))
        .select("earlier_id", "words", F.explode("blocks").alias("earlier_block"))
        .select(join_key, F.array_join(block, " ").alias("words"))
    )
    linked_blocks = lookup_join(
        links.select("*", join_key), stored(blocks.distinct()), "key"
    )
    reference = F.struct("block", "earlier_id", "earlier_block", "words")
    return stored(
        linked_blocks.groupBy("doc_id").agg(
            F.collect_list(reference).alias("references")
        )
    )


def _remove_duplicate_spans(
    text: str | None, references: list[dict] | None, min_words: int, block_words: int
) -> tuple:
    doc_words = (text or "").encode().split()
    factors = []
    for reference in references or ():
        offset = reference["block"] * block_words
        earlier_offset = reference["earlier_block"] * block_words
        block = doc_words[offset : offset + block_words + min_words - 1]
        for start, end, ref_start in find_long_factors(
            block, reference["words"].encode().split(), min_words
        ):
            factors.append(
                (
                    offset + start,
                    offset + end,
                    reference["earlier_id"],
                    earlier_offset + ref_start,
                )
            )
    spans = _resolve_overlaps(factors)
    if spans:
        segments = _WORD_AND_SPACE_PATTERN.findall(text)
        leading_whitespace = text[: len(text) - sum(map(len, segments))]
        for start, end, *_ in spans:
            segments[start:end] = [""] * (end - start)
        text = leading_whitespace + "".join(segments)
    return text, len(doc_words), sum(end - start for start, end, *_ in spans), spans


def _resolve_overlaps(
    factors: Iterable[tuple[int, int, int, int]],
) -> list[tuple[int, int, int, int]]:
    """Trim overlapping factors, and merge adjacent ones that are also contiguous in the same earlier document."""
    spans, prev_end = [], 0
    for start, end, earlier_id, ref_start in sorted(
        factors, key=lambda factor: (factor[0], -factor[1], factor)
    ):
        if end <= prev_end:
            continue
        shift = ref_start - start
        start = max(start, prev_end)
        if (
            spans
            and start == prev_end
            and (earlier_id, shift) == (spans[-1][2], spans[-1][3] - spans[-1][0])
        ):
            start = spans.pop()[0]
        spans.append((start, end, earlier_id, start + shift))
        prev_end = end
    return spans
