"""Join and union operators. The joins return the same rows as ``DataFrame.join`` but split hot keys across tasks."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunetally.operators.skew import SALT, HotKeys
from tunetally.scratch import materialize
from tunetally.session import shuffle_partitions


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "inner",
    *,
    skew_of: DataFrame | HotKeys | None = None,
) -> DataFrame:
    """Join a large fact table to a dimension table with one or a few rows per join key.

    A dimension within the session's broadcast threshold is left for Spark to broadcast. Otherwise, both sides
    are shuffled and the fact table's hot keys are salted. If ``facts`` is expensive to sample, set ``skew_of`` to
    the stored table that the key comes from, or to a ``HotKeys`` instance shared by several joins.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be a {how} join")
    hot_keys = (
        skew_of
        if isinstance(skew_of, HotKeys)
        else HotKeys(facts if skew_of is None else skew_of, key)
    )
    if fits_broadcast(dimension) or not hot_keys.values:
        return facts.join(dimension, key, how)
    return (
        hot_keys.spread(facts, key)
        .join(hot_keys.replicate(dimension, key), [key, SALT], how)
        .drop(SALT)
    )


@contextmanager
def repeated_lookup(
    facts: DataFrame, key: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that inner-joins ``facts`` to a dimension, like :func:`lookup_join` for iterative jobs.

    The fact table is salted, partitioned, sorted and cached once, so each iteration shuffles only the dimension.
    It should be a stored table, so that cached partitions are cheap to recompute if an executor is lost.
    """
    hot_keys = HotKeys(facts, key)
    salted_df = hot_keys.spread(facts, key).repartition(
        shuffle_partitions(facts.sparkSession), key, SALT
    )
    salted_df = salted_df.sortWithinPartitions(key, SALT).persist()
    try:
        yield lambda dimension: salted_df.join(
            hot_keys.replicate(dimension, key), [key, SALT]
        ).drop(SALT)
    finally:
        salted_df.unpersist()


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes. For a file-backed table, this is the total file size."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the optimizer's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimated_bytes(rows) <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, tile: int = 500
) -> DataFrame:
    """Inner-join two DataFrames on a skewed many-to-many key.

    Each key produces a cross product of its left and right rows. Large cross products are split into tiles of
    about ``tile`` by ``tile`` rows and distributed across tasks. Both inputs are read twice and should have no
    duplicate rows.
    """
    tagged_keys = left.select(key, F.lit(True).alias("_is_left")).union(
        right.select(key, F.lit(False))
    )
    left_count = F.count_if(F.col("_is_left"))
    right_count = F.count_if(~F.col("_is_left"))
    tile_counts = tagged_keys.groupBy(key).agg(
        F.ceil(left_count / tile).alias("_rows"),
        F.ceil(right_count / tile).alias("_columns"),
        (
            F.greatest(left_count, F.lit(1.0)) * F.greatest(right_count, F.lit(1.0))
            > tile * tile
        ).alias("_is_large"),
    )
    tile_counts = tile_counts.where("_is_large").drop("_is_large")
    if tile_counts.isEmpty():
        return left.join(right, key)
    tile_counts = materialize(tile_counts)

    def assign_tiles(
        rows: DataFrame, hash_axis: str, replication_axis: str
    ) -> DataFrame:
        tiled_df = (
            lookup_join(rows, tile_counts, key, "left")
            .fillna(1, ["_rows", "_columns"])
            .where(F.col(replication_axis) > 0)
            .withColumn(hash_axis, F.pmod(F.xxhash64(*rows.columns), hash_axis))
            .withColumn(
                replication_axis,
                F.explode(F.sequence(F.lit(0), F.col(replication_axis) - 1)),
            )
        )
        # Use a fixed partition count: AQE would coalesce these partitions, which are small before the join.
        return tiled_df.repartition(
            shuffle_partitions(rows.sparkSession), key, "_rows", "_columns"
        )

    joined = assign_tiles(left, "_rows", "_columns").join(
        assign_tiles(right, "_columns", "_rows"), [key, "_rows", "_columns"]
    )
    return joined.drop("_rows", "_columns")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
