"""Jaccard similarity self-join using prefix filtering.

When each set's items are sorted by ascending frequency, two similar sets must share an item in their prefixes.
Only pairs that pass this prefix filter and a size filter are compared in full, so frequent items outside the prefixes
generate no candidates and no match is lost. The bounds come from Xiao, Wang, Lin and Yu, "Efficient Similarity Joins
for Near Duplicate Detection" (WWW 2008).

The exact method is quadratic when many sets contain only frequent items. The approximate method also requires
candidates to share a MinHash LSH band, with a false negative rate of at most 1 in 10,000. The caller selects the
method, and whether a pair is found never depends on the other sets.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunetally.operators.duplicates import (
    expand_member_pairs,
    set_fingerprint,
    with_representative,
)
from tunetally.operators.joins import lookup_join, tiled_join
from tunetally.operators.ordered import Ordered
from tunetally.operators.skew import SALT, HotKeys
from tunetally.scratch import materialize, release
from tunetally.session import shuffle_partitions

_FALSE_NEGATIVE_RATE = 1e-4
# The band size is chosen so that a pair exactly at the threshold matches on a band with about this probability.
_BAND_MATCH_PROBABILITY = 0.25


def similar_sets(
    entries: DataFrame,
    set_id: str,
    item_col: str,
    threshold: Fraction,
    min_size: int = 1,
    exact: bool = False,
) -> DataFrame:
    """Return set pairs ``left`` < ``right`` that meet the threshold, with exact ``shared`` count and ``similarity``.

    ``entries`` must contain distinct (set, item) rows. Sets with fewer than ``min_size`` items are excluded.
    Identical sets are always matched; with ``exact``, so are all other qualifying pairs.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    entries = materialize(entries.select(set_id, item_col).toDF("set", "item"))
    sets = entries.groupBy("set").agg(
        F.count("*").alias("size"), set_fingerprint("item").alias("contents")
    )
    sets = materialize(
        with_representative(
            sets.where(F.col("size") >= min_size), "set", "contents", "first"
        )
    )
    distinct_sets = sets.where(F.col("set") == F.col("first")).select("set", "size")

    prefixes = materialize(_prefix_items(entries, distinct_sets, threshold))
    buckets = (
        prefixes.withColumn("bucket", F.xxhash64("item"))
        if exact
        else _explode_lsh_buckets(prefixes, entries, threshold)
    )
    buckets = materialize(buckets)
    candidates = materialize(_candidates(buckets, threshold))
    candidate_items = tiled_join(candidates, entries.toDF("left", "item"), "left")
    shared_items = candidate_items.join(
        entries.toDF("right", "item"), ["right", "item"], "left_semi"
    )
    overlaps = shared_items.groupBy("left", "right", "sizes").agg(
        F.count("*").alias("shared")
    )
    union_size = F.col("sizes") - F.col("shared")
    similar_pairs = overlaps.where(
        _meets_threshold(F.col("shared"), threshold, union_size)
    )
    similar_pairs = similar_pairs.select(
        "left", "right", "shared", (F.col("shared") / union_size).alias("similarity")
    )

    duplicate_sets = (
        sets.where(F.col("set") != F.col("first")).select("first", "size").distinct()
    )
    matches = materialize(
        similar_pairs.union(duplicate_sets.select("first", "first", "size", F.lit(1.0)))
    )
    release(entries, prefixes, buckets, candidates)
    return expand_member_pairs(matches, sets.select("first", "set"))


def _prefix_items(
    entries: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return each set's prefix: the items that could be the rarest one it shares with a similar set.

    ``remaining`` counts items from there on. ``suits_larger`` flags the shorter prefix for equal or larger matches.
    """
    frequencies = entries.groupBy("item").agg(F.count("*").alias("frequency"))
    items = lookup_join(
        lookup_join(entries, sets, "set"), frequencies, "item", skew_of=entries
    )
    items = (
        Ordered.by(items, ["frequency", "item"], within="set", skew_of=entries)
        .running(position=F.lit(1))
        .rows()
    )
    items = items.withColumn("remaining", F.col("size") - F.col("position") + 1)
    in_probe_prefix = (F.col("frequency") > 1) & _meets_threshold(
        F.col("remaining"), threshold, F.col("size")
    )
    in_index_prefix = _meets_threshold(
        F.col("remaining"), 2 * threshold / (1 + threshold), F.col("size")
    )
    return items.where(in_probe_prefix).select(
        "item", "set", "size", "remaining", in_index_prefix.alias("suits_larger")
    )


def _explode_lsh_buckets(
    prefixes: DataFrame, entries: DataFrame, threshold: Fraction
) -> DataFrame:
    """Explode each prefix item into one row per shared LSH band, hashing the item and band into ``bucket``."""
    hot_sets = HotKeys(entries, "set")
    members = lookup_join(
        entries, prefixes.select("set").distinct(), "set", "left_semi", skew_of=hot_sets
    )
    # Repartition by set first, since partial aggregation buffers all of a set's MinHash values in every task it spans.
    grouped_sets = (
        hot_sets.spread(members, "set").repartition("set", SALT).groupBy("set")
    )
    signatures = materialize(grouped_sets.agg(_minhash_bands(threshold).alias("bands")))
    banded = lookup_join(
        prefixes, materialize(_shared_bands(signatures)), "set", skew_of=hot_sets
    )
    release(signatures)
    # Set the partition count explicitly, or AQE would coalesce these partitions, which are small before the explode.
    banded = banded.repartition(
        shuffle_partitions(prefixes.sparkSession), "set", "item"
    )
    buckets = banded.withColumn("band", F.explode("bands")).withColumn(
        "bucket", F.xxhash64("item", "band")
    )
    return buckets.select("bucket", "set", "size", "remaining", "suits_larger")


def _shared_bands(signatures: DataFrame) -> DataFrame:
    """Return each ``set`` with the ``bands`` it shares with another set. Unique bands cannot produce candidates."""
    bands = signatures.select("set", F.explode("bands").alias("band"))
    shared_bands = (
        bands.groupBy("band").count().where(F.col("count") > 1).select("band")
    )
    return (
        lookup_join(bands, shared_bands, "band", "left_semi")
        .groupBy("set")
        .agg(F.collect_list("band").alias("bands"))
    )


def _minhash_bands(threshold: Fraction) -> Column:
    """Return an aggregate expression over a set's items that produces one hash per MinHash band."""
    similarity = min(float(threshold), 0.9)
    band_size = max(round(math.log(_BAND_MATCH_PROBABILITY, similarity)), 1)
    num_bands = math.ceil(math.log(_FALSE_NEGATIVE_RATE, 1 - similarity**band_size))
    minhashes = [
        F.min(F.xxhash64(F.lit(seed), "item")) for seed in range(num_bands * band_size)
    ]
    return F.array(
        [F.xxhash64(*minhashes[band::num_bands]) for band in range(num_bands)]
    )


def _candidates(buckets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return candidate pairs, with the smaller set as ``left`` and the sum of both set sizes as ``sizes``."""
    min_overlap_ratio = threshold / (1 + threshold)
    smaller, larger = (
        sets.select("bucket", "set", "size", "remaining").toDF(
            "bucket", side, f"{side}_size", f"{side}_remaining"
        )
        for side, sets in (("left", buckets.where("suits_larger")), ("right", buckets))
    )
    pairs = tiled_join(smaller, larger, "bucket")
    total_size = F.col("left_size") + F.col("right_size")
    is_ordered = F.struct("left_size", "left") < F.struct("right_size", "right")
    can_reach_threshold = _meets_threshold(
        F.least("left_remaining", "right_remaining"), min_overlap_ratio, total_size
    )
    return (
        pairs.where(is_ordered & can_reach_threshold)
        .select("left", "right", total_size.alias("sizes"))
        .distinct()
    )


def _meets_threshold(count: Column, min_ratio: Fraction, total: Column) -> Column:
    return count * min_ratio.denominator >= total * min_ratio.numerator
