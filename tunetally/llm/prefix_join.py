"""Exact Jaccard set-similarity self-join with adaptive prefix filtering, after Wang, Li and Feng (SIGMOD 2012).

Tokens are ordered by ascending frequency. If a set of n tokens must share at least k with another set, one of them is
among its first n - k + 1 tokens, and m of them are among its first n - k + m. Each set chooses its own m: a longer
prefix costs more lookups, but fewer candidate pairs reach the m matches required for verification.

Pairs are never materialized, since thousands of near-duplicates would produce millions. Each set is indexed in a home
partition, which similar sets tend to share, and probes the partitions in which its prefix has enough matches. Each
partition's build side and probe side (``is_visitor``) are split into tiles of bounded size. Each tile is filtered and
verified independently, and returns only link counts and a spanning forest.
"""

from collections.abc import Sequence
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunetally.llm.batches import make_row_udf, find_run_starts
from tunetally.llm.tables import stored
from tunetally.operators.joins import tiled_join
from tunetally.session import shuffle_partitions

_MAX_PREFIX_MATCHES = 16
# Approximate per-token cost of verifying a candidate, measured in prefix lookups.
_VERIFY_COST = 0.1
_TILE_TOKENS = 2**18

_PREFIX_SCHEMA = "prefix array<bigint>, matches int, home bigint"
_LINK_RESULT_ARROW_SCHEMA = pa.schema(
    {"set_id": pa.int64(), "n_links": pa.int64(), "joined_to": pa.int64()}
)


def link_similar_sets(
    sets: DataFrame, threshold: Fraction, sets_per_tile: int = 512
) -> DataFrame:
    """Link the sets whose Jaccard similarity is at least ``threshold``.

    ``sets`` is a materialized table of ``set_id``, ``copies`` and ``tokens``, an array of distinct integers. The result
    has one row per set and tile in which it has links: ``set_id``, ``n_links`` (the total ``copies`` of its matches in
    that tile) and ``joined_to``, the smallest set id in its component within the tile. These edges yield the same
    connected components as the full set of links.
    """
    prefixes = stored(_build_prefixes(sets, threshold))
    tiled_sets = _assign_tiles(
        sets, prefixes, stored(_find_candidate_partitions(prefixes)), sets_per_tile
    )
    # Fix the partition count, or adaptive query execution would coalesce tiles, which are small but costly to process.
    tiles = tiled_sets.repartition(
        shuffle_partitions(sets.sparkSession), "tile"
    ).groupBy("tile")
    schema = ", ".join(f"{name} bigint" for name in _LINK_RESULT_ARROW_SCHEMA.names)
    return tiles.applyInArrow(lambda tile: _link_tile(tile, threshold), schema)


def choose_prefix(
    tokens: np.ndarray, frequencies: np.ndarray, size: int, threshold: Fraction
) -> tuple:
    """Return a set's lowest-cost prefix, required match count and home partition.

    ``tokens`` holds only the shared tokens of a set of ``size`` tokens. Unshared tokens sort first and fill their
    prefix positions at no cost. Each prefix token produces one index hit per other set containing it. Since a candidate
    needs m hits, at most one hit in m leads to a verification.
    """
    order = np.lexsort((tokens, frequencies))
    tokens = tokens[order]
    frequencies = frequencies[order]
    min_overlap = -(-size * threshold.numerator // threshold.denominator)
    matches = np.arange(1, min(min_overlap, _MAX_PREFIX_MATCHES) + 1)
    lengths = len(tokens) - min_overlap + matches
    index_hits = np.cumsum(frequencies - 1)[lengths - 1]
    best = np.argmin(index_hits + index_hits / matches * size * _VERIFY_COST)
    # Partition by the smallest token with a frequency close to that at the end of the prefix. Near-duplicates usually
    # share this hash, and it is determined by neither their individual edits nor common boilerplate.
    boundary_frequency = frequencies[lengths[0] - 1]
    partition_key = tokens[
        (2 * frequencies >= boundary_frequency)
        & (frequencies <= 2 * boundary_frequency)
    ].min()
    return tokens[: lengths[best]].copy(), int(matches[best]), int(partition_key)


def can_reach_threshold(
    num_shared: Column, size: Column, threshold: Fraction
) -> Column:
    """Check whether a set of ``size`` tokens, ``num_shared`` of which occur in other sets, can reach ``threshold``."""
    return num_shared * threshold.denominator >= size * threshold.numerator


def _build_prefixes(sets: DataFrame, threshold: Fraction) -> DataFrame:
    with_size = sets.withColumn("size", F.size("tokens").cast("bigint"))
    postings = with_size.select("set_id", "size", F.explode("tokens").alias("token"))
    frequencies = (
        postings.groupBy("token")
        .agg(F.count("*").alias("frequency"))
        .where("frequency > 1")
    )
    shared = postings.join(stored(frequencies), "token").groupBy("set_id", "size")
    shared = shared.agg(F.collect_list(F.struct("token", "frequency")).alias("shared"))
    shared = shared.where(
        can_reach_threshold(F.size("shared").cast("bigint"), F.col("size"), threshold)
    )
    prefix_struct = make_row_udf(
        partial(choose_prefix, threshold=threshold), _PREFIX_SCHEMA
    )("shared.token", "shared.frequency", "size")
    return shared.select("set_id", "size", prefix_struct.alias("choice")).select(
        "set_id", "size", "choice.*"
    )


def _find_candidate_partitions(prefixes: DataFrame) -> DataFrame:
    """Find the partitions each set must probe: those with a key up to its own and enough prefix matches overall."""
    probes = prefixes.select(
        "set_id", "size", "home", "matches", F.explode("prefix").alias("token")
    )
    index = probes.groupBy("token", F.col("home").alias("visited")).agg(
        F.min("matches").alias("fewest")
    )
    hits = (
        tiled_join(probes, index, "token")
        .where("visited <= home")
        .groupBy("set_id", "size", "matches", "visited")
    )
    hits = hits.agg(
        (F.count("*") >= F.least("matches", F.min("fewest"))).alias("is_enough")
    )
    return hits.where("is_enough").select("set_id", "size", "visited")


def _assign_tiles(
    sets: DataFrame, prefixes: DataFrame, probe_side: DataFrame, sets_per_tile: int
) -> DataFrame:
    """Split each partition into a grid of tiles, replicating build sets along a row and probe sets along a column."""
    build_side = prefixes.select(
        "set_id",
        "size",
        F.col("home").alias("visited"),
        F.lit(False).alias("is_visitor"),
    )
    both_sides = build_side.unionByName(
        probe_side.withColumn("is_visitor", F.lit(True))
    )
    is_probe = F.col("is_visitor")
    effective_size = F.greatest("size", F.lit(_TILE_TOKENS // sets_per_tile))

    def count_splits(side: Column) -> Column:
        return F.least(
            F.ceil(F.sum(F.when(side, effective_size)) / _TILE_TOKENS), F.count_if(side)
        )

    grids = both_sides.groupBy("visited").agg(
        count_splits(~is_probe).alias("rows"), count_splits(is_probe).alias("columns")
    )
    multi_tile_grids = stored(grids.where("rows > 1 OR columns > 1"))
    assignments = (
        both_sides.drop("size")
        .join(multi_tile_grids, "visited", "left")
        .fillna(1, ["rows", "columns"])
    )
    assignments = assignments.join(prefixes, "set_id").join(sets, "set_id")
    for axis, count_col, is_fixed in (
        ("row", "rows", ~is_probe),
        ("column", "columns", is_probe),
    ):
        hashed_split = F.array(F.pmod(F.xxhash64("set_id"), count_col))
        all_splits = F.sequence(F.lit(0), F.col(count_col) - 1)
        assignments = assignments.withColumn(
            axis, F.explode(F.when(is_fixed, hashed_split).otherwise(all_splits))
        )
    return assignments.withColumn("tile", F.concat_ws(":", "visited", "row", "column"))


def _link_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Link similar sets in a tile. Each pair is checked once, with the greater (``home``, ``set_id``) as the probe."""
    names = ("set_id", "home", "matches", "copies", "is_visitor")
    ids, partition_keys, matches, copies, is_probe = (
        tile[name].to_numpy() for name in names
    )
    prefixes, sets = (
        [value.values.to_numpy() for value in tile[name]]
        for name in ("prefix", "tokens")
    )
    sizes = np.array([len(tokens) for tokens in sets])
    build_rows = np.flatnonzero(~is_probe)
    prefix_index, token_index = (
        _BitSets([lists[row] for row in build_rows]) for lists in (prefixes, sets)
    )

    n_links = np.zeros(len(tile), np.int64)
    joined_to = ids.copy()
    for probe in np.flatnonzero(is_probe):
        candidates = np.flatnonzero(
            (partition_keys[build_rows] < partition_keys[probe])
            | (ids[build_rows] < ids[probe])
        )
        if not len(candidates):
            continue
        min_matches = np.minimum(matches[build_rows[candidates]], matches[probe])
        candidates = candidates[
            prefix_index.overlaps(prefixes[probe], candidates) >= min_matches
        ]
        overlaps = token_index.overlaps(sets[probe], candidates)
        unions = sizes[build_rows[candidates]] + sizes[probe] - overlaps
        matched_rows = build_rows[
            candidates[overlaps * threshold.denominator >= unions * threshold.numerator]
        ]
        n_links[matched_rows] += copies[probe]
        n_links[probe] += copies[matched_rows].sum()
        component_ids = np.append(joined_to[matched_rows], joined_to[probe])
        joined_to[np.isin(joined_to, component_ids)] = component_ids.min()
    return pa.table(
        [column[n_links > 0] for column in (ids, n_links, joined_to)],
        _LINK_RESULT_ARROW_SCHEMA,
    )


class _BitSets:
    """Token sets stored as bitsets, with one bit per token in their combined vocabulary."""

    def __init__(self, sets: Sequence[np.ndarray]):
        tokens = np.sort(np.concatenate([np.zeros(1, np.int64), *sets]))
        self._tokens = tokens[find_run_starts(tokens)]
        self._rows = np.array([self._bits(tokens) for tokens in sets])

    def overlaps(self, tokens: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return the size of the intersection of ``tokens`` with each of the given rows."""
        return np.bitwise_count(self._rows[rows] & self._bits(tokens)).sum(
            axis=1, dtype=np.int64
        )

    def _bits(self, tokens: np.ndarray) -> np.ndarray:
        positions = np.searchsorted(self._tokens, tokens) % len(self._tokens)
        flags = np.zeros(-(-len(self._tokens) // 64) * 64, bool)
        flags[positions[self._tokens[positions] == tokens]] = True
        return np.packbits(flags).view(np.uint64)
