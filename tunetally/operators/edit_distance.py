"""Exact edit-distance self-join within blocks of any size.

Only strings that share a signature are compared. Small blocks use the blocking key as the signature. In oversized
blocks, each string is split into segments: ``k`` edits affect at most ``k`` segments, so two matching strings agree
outside some ``k`` segments, and each choice of unedited segments forms a signature. Signature buckets that are still
oversized, for example because of a common first name, are split again using finer segments.
"""

import json
import math
from collections.abc import Sequence
from itertools import accumulate, combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunetally.operators.duplicates import expand_member_pairs, with_representative
from tunetally.operators.joins import lookup_join, union_by_name, tiled_join
from tunetally.scratch import materialize
from tunetally.session import shuffle_partitions


def edit_distance_join(
    df: DataFrame,
    id_col: str,
    block_col: str,
    text_col: str,
    max_distance: int,
    segments_per_edit: Sequence[int] = (3, 6, 12),
    max_bucket_size: int | None = None,
) -> DataFrame:
    """Return all same-block pairs ``left`` < ``right`` within ``max_distance`` edits, with their ``distance``.

    IDs must be unique, and blocks and texts non-null. The last two parameters affect performance only. By default,
    a bucket is oversized when its string count exceeds the signatures per string at the next segmentation level.
    """
    df = df.select(id_col, block_col, text_col).toDF("id", "block", "text")
    df = df.withColumn("spelling", F.to_json(F.array("block", "text")))
    df = materialize(
        with_representative(df, "id", "spelling", "first").drop("spelling")
    )
    distinct_texts = df.where(F.col("id") == F.col("first")).select(
        "id", "text", "block"
    )

    signatures = distinct_texts.withColumns(
        {"signature": F.xxhash64("block"), "own": F.lit(True)}
    )
    small_bucket_dfs = []
    for num_segments in (
        max(max_distance, 1) * per_edit for per_edit in segments_per_edit
    ):
        default_limit = math.comb(num_segments, max_distance) * len(
            _length_changes(max_distance)
        )
        bucket_sizes = signatures.where("own").groupBy("signature").count()
        oversized_buckets = materialize(
            bucket_sizes.where(
                F.col("count")
                > (default_limit if max_bucket_size is None else max_bucket_size)
            )
        )
        if oversized_buckets.isEmpty():
            break
        small_bucket_dfs.append(
            lookup_join(signatures, oversized_buckets, "signature", "left_anti")
        )
        texts_to_split = lookup_join(
            signatures, oversized_buckets, "signature", "left_semi"
        ).select(distinct_texts.columns)
        signatures = materialize(
            _build_signatures(texts_to_split, num_segments, max_distance)
        )

    exact_matches = df.where(F.col("id") != F.col("first")).select(
        "first", "first", F.lit(0)
    )
    matches = materialize(
        _match_candidates(union_by_name([*small_bucket_dfs, signatures]), max_distance)
        .union(exact_matches)
        .distinct()
    )
    return expand_member_pairs(matches, df.select("first", "id"))


def _match_candidates(signatures: DataFrame, max_distance: int) -> DataFrame:
    """Return pairs within ``max_distance`` where the longer string has one of the shorter's ``own`` signatures."""
    shorter, longer = (
        texts.drop("own").withColumnsRenamed(
            {"id": side, "text": f"{side}_text", "block": f"{side}_block"}
        )
        for side, texts in (("left", signatures.where("own")), ("right", signatures))
    )
    is_ordered = F.struct(F.length("left_text"), "left") < F.struct(
        F.length("right_text"), "right"
    )
    pairs = tiled_join(shorter, longer, "signature").where(
        is_ordered & (F.col("left_block") == F.col("right_block"))
    )
    pairs = pairs.select(
        "left",
        "right",
        F.levenshtein("left_text", "right_text", max_distance).alias("distance"),
    )
    return pairs.where(F.col("distance") >= 0)


def _build_signatures(texts: DataFrame, num_segments: int, num_edits: int) -> DataFrame:
    """Generate each string's ``own`` signatures, plus probe signatures for matches of equal or shorter length."""
    pattern_schema = "array<struct<mask int, growth int, own boolean, runs array<struct<start int, end int, shift int>>>>"
    patterns = F.from_json(
        F.lit(json.dumps(_edit_patterns(num_segments, num_edits))), pattern_schema
    )
    target_length = F.length("text") - F.col("growth")

    def extract_run(run: Column) -> Column:
        start, end = [
            F.floor(run[bound].cast("long") * target_length / num_segments).cast("int")
            for bound in ("start", "end")
        ]
        return F.substring("text", start + run["shift"] + 1, end - start)

    unedited_runs = [
        extract_run(F.col("runs")[index]) for index in range(num_edits + 1)
    ]
    signature = F.xxhash64(
        "block", F.lit(num_segments), target_length, "mask", *unedited_runs
    ).alias("signature")
    # Repartition by ID before exploding, to spread the work and deduplicate signatures without another shuffle.
    repartitioned = texts.repartition(
        shuffle_partitions(texts.sparkSession), "id"
    ).distinct()
    exploded = repartitioned.select("*", F.inline(patterns)).where(target_length >= 0)
    return exploded.groupBy(*texts.columns, signature).agg(
        F.bool_or("own").alias("own")
    )


def _edit_patterns(num_segments: int, num_edits: int) -> list[dict]:
    """Enumerate all combinations of edited segments and length changes, with the unedited runs between them."""
    patterns = []
    for mask, edited_segments in enumerate(
        combinations(range(num_segments), num_edits)
    ):
        starts, ends = [0, *[segment + 1 for segment in edited_segments]], [
            *edited_segments,
            num_segments,
        ]
        for deltas in _length_changes(num_edits):
            shifts = accumulate(deltas, initial=0)
            runs = [
                {"start": start, "end": end, "shift": shift}
                for start, end, shift in zip(starts, ends, shifts)
            ]
            patterns.append(
                {
                    "mask": mask,
                    "growth": sum(deltas),
                    "own": not any(deltas),
                    "runs": runs,
                }
            )
    return patterns


def _length_changes(num_edits: int) -> list[tuple[int, ...]]:
    """List length deltas (-1, 0 or 1) per edited segment. Extra edits in a segment are attributed to its neighbours."""
    return [
        deltas for deltas in product((-1, 0, 1), repeat=num_edits) if sum(deltas) >= 0
    ]
