"""Near-duplicate detection based on the Jaccard similarity of word shingles.

A first pass over the corpus counts the shingles that are unique to each document. These are the rarest and sort first
in a prefix, so a document whose prefix contains nothing else cannot match another. This prunes most documents. The
remaining shingle sets are deduplicated, and :mod:`tunetally.llm.prefix_join` links the distinct sets.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunetally.llm.batches import (
    hash_windows,
    hash_words,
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
from tunetally.llm.prefix_join import can_reach_threshold, link_similar_sets
from tunetally.llm.tables import ROW, nest_columns, unnest_columns, stored
from tunetally.operators.components import connected_components
from tunetally.session import shuffle_partitions

# A count bucket stores one value per document, so it can cover more text than a shingle bucket.
_BUCKETS_PER_ID_BUCKET = 32


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    sets_per_tile: int = 512,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` per document.

    Each document is represented by its distinct shingles of ``shingle_words`` words, after ASCII lowercasing; a shorter
    text is a single shingle. Two documents are linked if their Jaccard similarity is at least ``threshold``.
    ``component_id`` is the smallest id in the connected component, and ``n_links`` counts the linked documents,
    including exact duplicates. The join is exact, except that shingles are compared by their 64-bit hashes. Each tile
    compares about ``sets_per_tile`` sets on each side.

    Null texts and texts without words have an empty set and no links. Long texts are not truncated. Rows that share an
    id are treated as one document, using the text with the greatest hash. Rows with a null id are dropped.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need at least one word, and the threshold must be above 0 and at most 1"
        )
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    rows = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").alias("text")
    )
    rows = rows.dropna(subset="doc_id")
    shingled = stored(
        _shingle_documents(
            rows,
            stored(_count_unshared_shingles(rows, shingle_words)),
            shingle_words,
            min_similarity,
        )
    )

    candidates = shingled.where("digest IS NOT NULL")
    agg_exprs = [
        F.min("doc_id").alias("set_id"),
        F.count("*").alias("copies"),
        F.first("tokens").alias("tokens"),
    ]
    sets = stored(candidates.groupBy("digest").agg(*agg_exprs))
    components = _find_components(
        stored(link_similar_sets(sets.drop("digest"), min_similarity, sets_per_tile))
    )
    labeled_sets = stored(
        sets.drop("tokens").join(components, "set_id", "left").fillna(0, "n_links")
    )
    labeled_docs = candidates.join(labeled_sets, "digest").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "set_id").alias("component_id"),
        (F.col("n_links") + F.col("copies") - 1).alias("n_links"),
    )
    singletons = shingled.where("digest IS NULL").select(
        "doc_id", "n_shingles", "doc_id", F.lit(0)
    )
    return labeled_docs.union(singletons)


def deduplicate_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each cluster found by :func:`group_near_duplicates`.

    Rows with a null id and documents without words are always kept.
    """
    duplicate_ids = (
        group_near_duplicates(docs, shingle_words, threshold)
        .where("doc_id > component_id")
        .select("doc_id")
    )
    rows = nest_columns(docs, doc_id=F.col("doc_id"))
    # Spark also applies the rank filter before the shuffle, and the join reuses that shuffle.
    rank = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.desc(F.xxhash64(f"{ROW}.text")))
    )
    unique_by_id = (
        rows.dropna(subset="doc_id").withColumn("rank", rank).where("rank = 1")
    )
    deduplicated = unique_by_id.join(stored(duplicate_ids), "doc_id", "left_anti")
    return unnest_columns(deduplicated).union(
        unnest_columns(rows.where("doc_id IS NULL"))
    )


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text in ascending order."""
    word_hashes, row_indices = hash_words(pc.ascii_lower(texts))
    hashes, starts = hash_windows(word_hashes, row_indices, shingle_words)
    word_bounds = np.searchsorted(row_indices, np.arange(len(texts) + 1))
    window_bounds = np.searchsorted(starts, word_bounds)
    sets = []
    for (start, end), (window_start, window_end) in zip(
        pairwise(word_bounds), pairwise(window_bounds)
    ):
        shingles = hashes[window_start:window_end]
        if 0 < end - start < shingle_words:
            shingles, _ = hash_windows(
                word_hashes[start:end], row_indices[start:end], end - start
            )
        shingles = np.sort(shingles.view(np.int64))
        sets.append(shingles[find_run_starts(shingles)])
    return sets


def _find_components(tile_links: DataFrame) -> DataFrame:
    """Compute ``n_links`` and ``component_id`` per linked set by merging the spanning trees that share a set."""
    sets = tile_links.groupBy("set_id").agg(
        F.sum("n_links").alias("n_links"), F.min("joined_to").alias("node")
    )
    components = connected_components(
        tile_links.join(sets, "set_id").select("node", "joined_to")
    )
    labeled_sets = sets.join(components, "node", "left")
    return labeled_sets.select(
        "set_id", "n_links", F.coalesce("component", "node").alias("component_id")
    )


def _count_unshared_shingles(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Count, per id, the shingles that occur in no other row, as ``unshared``.

    Within a bucket, shingle hashes are truncated to 32 bits. A collision undercounts, which only sends an extra
    document to the exact join. Two occurrences prove that a shingle is shared, so each batch emits at most two, however
    frequent it is. With many buckets there is nearly one count per unshared shingle, so the counts are also packed
    before they are shuffled.
    """
    num_buckets = estimate_num_buckets(docs)
    num_id_buckets = max(
        num_buckets // _BUCKETS_PER_ID_BUCKET, shuffle_partitions(docs.sparkSession)
    )

    def index_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            sets = build_shingle_sets(batch["text"], shingle_words)
            hashes = np.concatenate(sets)
            ids = np.repeat(
                batch["doc_id"].to_numpy(), [len(shingles) for shingles in sets]
            )
            keep_mask, _ = _first_two_and_singleton_masks(hashes)
            entries = pa.record_batch(
                {"hash": hashes[keep_mask].astype(np.int32), "doc_id": ids[keep_mask]}
            )
            yield pack_buckets(entries, assign_buckets(hashes[keep_mask], num_buckets))

    def count_singletons(
        packed_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        hashes = np.empty(0, np.int32)
        ids = np.empty(0, np.int64)
        is_singleton = np.empty(0, bool)
        for chunk in unpack_bucket(packed_batches):
            hashes = np.append(hashes, chunk["hash"])
            ids = np.append(ids, chunk["doc_id"])
            keep_mask, is_singleton = _first_two_and_singleton_masks(hashes)
            hashes = hashes[keep_mask]
            ids = ids[keep_mask]
            is_singleton = is_singleton[keep_mask]
        ids, counts = np.unique(ids[is_singleton], return_counts=True)
        entries = pa.record_batch({"doc_id": ids, "unshared": counts.astype(np.int32)})
        yield pack_buckets(
            entries, assign_buckets(pd.util.hash_array(ids), num_id_buckets)
        )

    def sum_counts(
        packed_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = pa.schema({"doc_id": pa.int64(), "unshared": pa.int64()}).empty_table()
        for chunk in unpack_bucket(packed_batches):
            counts = pa.concat_tables(
                [totals, pa.table(chunk, totals.schema)]
            ).group_by("doc_id", use_threads=False)
            totals = counts.aggregate([("unshared", "sum")]).rename_columns(
                totals.column_names
            )
        yield from totals.to_batches()

    packed = docs.mapInArrow(
        index_shingles, f"{BUCKET} bigint, hash array<int>, doc_id array<bigint>"
    )
    partial_counts = packed.groupBy(BUCKET).applyInArrow(
        count_singletons, f"{BUCKET} bigint, doc_id array<bigint>, unshared array<int>"
    )
    return partial_counts.groupBy(BUCKET).applyInArrow(
        sum_counts, "doc_id bigint, unshared bigint"
    )


def _first_two_and_singleton_masks(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask selecting at most two occurrences of each value, and a mask of the values that occur once."""
    order = np.argsort(values)
    starts = find_run_starts(values[order])
    is_singleton = np.diff(starts, append=len(values)) == 1
    first_two, singletons = np.zeros((2, len(values)), bool)
    first_two[order[starts]] = first_two[order[starts[~is_singleton] + 1]] = singletons[
        order[starts[is_singleton]]
    ] = True
    return first_two, singletons


def _shingle_documents(
    docs: DataFrame, unshared_counts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Compute ``n_shingles`` per document, plus ``tokens`` and ``digest`` for those with enough shared shingles."""

    def shingle_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            sets = build_shingle_sets(batch["text"], shingle_words)
            sizes = np.array([len(shingles) for shingles in sets])
            candidate_mask = (sizes > 0) & can_reach_threshold(
                sizes - batch["unshared"].to_numpy(), sizes, threshold
            )
            sets = [
                shingles if is_candidate else None
                for shingles, is_candidate in zip(sets, candidate_mask)
            ]
            digests = [
                None if shingles is None else xxhash.xxh3_128_hexdigest(shingles)
                for shingles in sets
            ]
            columns = [
                batch["doc_id"],
                sizes,
                pa.array(digests, pa.string()),
                pa.array(sets, pa.list_(pa.int64())),
            ]
            yield pa.record_batch(columns, ["doc_id", "n_shingles", "digest", "tokens"])

    texts = docs.groupBy("doc_id").agg(
        F.max_by("text", F.xxhash64("text")).alias("text"), F.count("*").alias("rows")
    )
    # Ignore the count for a duplicated id, since it may include texts other than the selected one.
    safe_unshared = F.coalesce(
        F.when(F.col("rows") == 1, F.col("unshared")), F.lit(0)
    ).alias("unshared")
    with_counts = texts.join(unshared_counts, "doc_id", "left").select(
        "doc_id", "text", safe_unshared
    )
    return with_counts.mapInArrow(
        shingle_batches,
        "doc_id bigint, n_shingles bigint, digest string, tokens array<bigint>",
    )
