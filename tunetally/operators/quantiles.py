"""Exact global ranks and quantile scores, computed over distinct values."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunetally.operators.joins import lookup_join
from tunetally.operators.ordered import Ordered


def with_rank(df: DataFrame, measure_col: str, output_col: str) -> DataFrame:
    """Add a descending rank, as in SQL ``RANK``. ``measure_col`` must not be null. ``df`` is scanned twice."""
    df = df.withColumn("_descending", F.negative(measure_col))
    counts = (
        Ordered.by(df.groupBy("_descending").count(), ["_descending"])
        .running(upto=F.col("count"))
        .rows()
    )
    ranks = counts.select(
        "_descending", (F.col("upto") - F.col("count") + 1).alias(output_col)
    )
    return lookup_join(df, ranks, "_descending").drop("_descending")


def with_quantile_scores(
    df: DataFrame, measures: Mapping[str, Column], num_quantiles: int
) -> DataFrame:
    """Add a score column per measure: ``1 + floor(num_quantiles * rows with a smaller value / total rows)``.

    Only each score's lower bound is collected, so rows are scored by comparison without a join.
    Measures must be numeric and non-null. ``df`` is scanned three times.
    """
    unpivoted = df.withColumns(dict(measures)).unpivot(
        [], list(measures), "measure", "value"
    )
    counts = Ordered.by(
        unpivoted.groupBy("measure", "value").count(), ["measure", "value"]
    )
    # Every measure has one value per row, so the running count modulo the row count resets for each measure.
    row_count = max(df.count(), 1)
    smaller_count = (F.col("upto") - F.col("count")) % row_count
    scores = (
        counts.running(upto=F.col("count"))
        .rows()
        .withColumn("score", 1 + F.floor(smaller_count * num_quantiles / row_count))
    )
    lower_bounds = (
        scores.groupBy("measure", "score").agg(F.min("value").alias("start")).collect()
    )

    def build_score_expr(name: str) -> Column:
        eligible_scores = [
            F.when(measures[name] >= row.start, row.score)
            for row in lower_bounds
            if row.measure == name
        ]
        return F.array_max(F.array(F.lit(1), *eligible_scores))

    return df.withColumns({name: build_score_expr(name) for name in measures})
