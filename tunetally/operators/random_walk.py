"""PageRank over items linked by shared group membership.

Each step goes from items to groups and back, which takes two joins on the memberships and avoids generating item
pairs. The random walk is reversible, so the conjugate gradient method can solve for the scores in about a quarter of
the steps that power iteration would need.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunetally.operators.joins import repeated_lookup
from tunetally.scratch import LoopCheckpointer, materialize


def random_walk_scores(
    memberships: DataFrame,
    group_col: str,
    item_col: str,
    damping: float = 0.85,
    tolerance: float = 0.001,
) -> DataFrame:
    """Return each ``item`` with its number of ``groups`` and its ``score``, given distinct (group, item) rows.

    Scores average 1 and have a relative error of at most ``tolerance``: they derive from a restart term of
    ``1 - damping`` per item, and the solver runs until no item's residual exceeds that fraction of the term.
    """
    if not 0 <= damping < 1:
        raise ValueError("The damping must be at least 0 and under 1")
    edges = materialize(
        memberships.select(
            F.col(group_col).alias("group"), F.col(item_col).alias("item")
        )
    )
    score, residual, direction, matvec = map(
        F.col, ["score", "residual", "direction", "effect"]
    )
    checkpointer = LoopCheckpointer()

    with repeated_lookup(edges, "item") as join_on_item, repeated_lookup(
        edges, "group"
    ) as join_on_group:

        def with_matvec(state: DataFrame, vector: Column) -> DataFrame:
            """Add ``effect``, the product ``(I - damping * P) @ vector``, where ``P`` is the transition matrix."""
            outflow = state.select("item", (vector / F.col("groups")).alias("flow"))
            group_flow = (
                join_on_item(outflow).groupBy("group").agg(F.avg("flow").alias("flow"))
            )
            inflow = (
                join_on_group(group_flow)
                .groupBy("item")
                .agg(F.sum("flow").alias("flow"))
            )
            next_state = state.join(inflow, "item").withColumn(
                "effect", vector - damping * F.col("flow")
            )
            return checkpointer.store(next_state.drop("flow"))

        state = (
            edges.groupBy("item")
            .agg(F.count("*").alias("groups"))
            .withColumn("score", F.lit(1.0))
        )
        state = with_matvec(state, score).withColumns(
            {"residual": 1 - damping - matvec, "direction": F.lit(0.0)}
        )
        prev_norm_sq = 1.0
        while True:
            norm_sq, max_residual = state.agg(
                _dot(residual, residual), F.max(F.abs(residual))
            ).first()
            if max_residual is None or max_residual <= tolerance * (1 - damping):
                # Adding the residual is one extra power iteration, which also keeps scores above the restart term.
                return state.select("item", "groups", (score + residual).alias("score"))
            state = with_matvec(
                state.withColumn(
                    "direction", residual + norm_sq / prev_norm_sq * direction
                ),
                direction,
            )
            step_size = norm_sq / state.agg(_dot(direction, matvec)).first()[0]
            state = state.withColumns(
                {
                    "score": score + step_size * direction,
                    "residual": residual - step_size * matvec,
                }
            )
            prev_norm_sq = norm_sq


def _dot(left: Column, right: Column) -> Column:
    """Return the inverse-degree-weighted inner product, under which the transition matrix is symmetric."""
    return F.sum(left * right / F.col("groups"))
