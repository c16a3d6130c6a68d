"""Sorting and top-k selection, globally or per group. Top-k rows are pruned in each task before any shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunetally.operators.joins import fits_broadcast, lookup_join
from tunetally.scratch import materialize


def balanced_sort(df: DataFrame, order_cols: Sequence[Column | str]) -> DataFrame:
    """Sort globally, breaking ties by source partition ID so that a skewed sort key can span multiple tasks."""
    return df.orderBy(*order_cols, F.spark_partition_id())


def top_k(df: DataFrame, measure_col: str, k: int, ties: Sequence[str]) -> DataFrame:
    """Return the top ``k`` rows, ordered by ``measure_col`` descending (nulls last) and then ``ties`` ascending."""
    return df.orderBy(F.desc(measure_col), *ties).limit(k)


def top_k_joined(
    df: DataFrame,
    dimensions: Mapping[str, DataFrame],
    measure_col: str,
    k: int,
    ties: Sequence[str],
    shortlist: int = 1000,
) -> DataFrame:
    """Apply :func:`top_k` after inner joins to ``dimensions``, which maps join keys to tables with one row per key.

    To avoid shuffling large dimensions, the top ``shortlist`` rows are broadcast-joined first. If at least ``k`` of
    them match every dimension, no other row can outrank them. Otherwise, fall back to joining all rows.
    """
    if k <= shortlist and not all(map(fits_broadcast, dimensions.values())):
        candidates = top_k(df, measure_col, shortlist, ties)
        for key, dimension in dimensions.items():
            # Safe to broadcast: the joins never add rows, so the count stays within the shortlist size.
            candidates = F.broadcast(candidates).join(dimension, key)
        candidates = materialize(candidates)
        if candidates.count() >= k:
            return top_k(candidates, measure_col, k, ties)
    for key, dimension in dimensions.items():
        df = lookup_join(df, dimension, key)
    return top_k(df, measure_col, k, ties)


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    measure_col: str,
    k: int,
    ties: Sequence[str],
    rank: str = "rank",
) -> DataFrame:
    """Return each group's top ``k`` rows by ``measure_col``, numbered from 1 in the ``rank`` column."""
    window = Window.partitionBy(*group_cols).orderBy(F.desc(measure_col), *ties)
    return df.withColumn(rank, F.row_number().over(window)).where(F.col(rank) <= k)


def top_rows_per_group(
    df: DataFrame, group_cols: Sequence[str], measure_col: str
) -> DataFrame:
    """Return the rows with the maximum ``measure_col`` in each group, including ties."""
    window = Window.partitionBy(*group_cols).orderBy(F.desc(measure_col))
    return (
        df.withColumn("_rank", F.rank().over(window))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )
