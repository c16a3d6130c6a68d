"""Node depths and subtree totals for a hierarchy that may contain cycles and missing parents.

Pointer jumping doubles the distance covered in each iteration, so a chain of length n takes about log2(n) iterations
over one row per node. The transitive closure of (ancestor, descendant) pairs is never built.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunetally.operators.joins import lookup_join
from tunetally.scratch import LoopCheckpointer, materialize


def roll_up(
    nodes: DataFrame, node_col: str, parent_col: str, amount_cols: Sequence[str]
) -> DataFrame:
    """Return each node with its ``depth`` and amounts summed over its subtree, counting every node once.

    Depth is the distance to a root (a node without a parent), or null if the ancestor chain ends in a cycle or a
    missing node. Amounts must not be null.
    """
    base_nodes = materialize(
        nodes.select(
            F.col(node_col).alias("node"),
            F.col(parent_col).alias("above"),
            *amount_cols,
        )
    )
    state = base_nodes.withColumns(
        {"depth": F.when(F.col("above").isNull(), 0), "lowest": F.col("node")}
    )
    checkpointer = LoopCheckpointer()
    jump_distance = 1
    prev_ancestor_count = None
    while ancestor_count := state.select(F.count_distinct("above")).first()[0]:
        # Once the set of ancestors stops shrinking, it contains exactly the nodes in cycles.
        if ancestor_count == prev_ancestor_count and jump_distance >= ancestor_count:
            state = _resolve_cycles(state, base_nodes, amount_cols)
            break
        state = checkpointer.store(_pointer_jump(state, jump_distance, amount_cols))
        jump_distance = jump_distance * 2
        prev_ancestor_count = ancestor_count
    return state.select(
        F.col("node").alias(node_col), F.col("depth").cast("int"), *amount_cols
    )


def _pointer_jump(
    state: DataFrame, jump_distance: int, amount_cols: Sequence[str]
) -> DataFrame:
    """Double the jump. ``above`` starts ``jump_distance`` levels up; depth, min ID and amounts cover closer nodes."""
    ancestors = state.select(
        F.col("node").alias("above"),
        F.struct("above", "depth", "lowest").alias("upper"),
    )
    descendant_totals = state.groupBy(F.col("above").alias("node")).agg(
        _sum_amounts(amount_cols).alias("lower")
    )
    joined = lookup_join(state, ancestors, "above", "left").join(
        descendant_totals, "node", "left"
    )
    return joined.select(
        "node",
        F.col("upper.above").alias("above"),
        F.coalesce("depth", F.col("upper.depth") + jump_distance).alias("depth"),
        F.least("lowest", "upper.lowest").alias("lowest"),
        *[
            (F.col(name) + F.coalesce(F.col("lower")[name], F.lit(0))).alias(name)
            for name in amount_cols
        ],
    )


def _resolve_cycles(
    state: DataFrame, base_nodes: DataFrame, amount_cols: Sequence[str]
) -> DataFrame:
    """Assign each node in a cycle its connected component's total, since pointer jumping overcounts in cycles."""
    contributions = state.select("node", "above").join(base_nodes.drop("above"), "node")
    contributions = contributions.groupBy(F.col("above").alias("node")).agg(
        *[F.sum(name).alias(name) for name in amount_cols]
    )
    cycle_nodes = materialize(
        contributions.join(state.select("node", "lowest"), "node")
    )
    cycle_totals = cycle_nodes.groupBy("lowest").agg(
        _sum_amounts(amount_cols).alias("loop")
    )
    joined = state.join(
        lookup_join(cycle_nodes, cycle_totals, "lowest").select("node", "loop"),
        "node",
        "left",
    )
    return joined.withColumns(
        {name: F.coalesce(F.col("loop")[name], name) for name in amount_cols}
    )


def _sum_amounts(amount_cols: Sequence[str]) -> Column:
    return F.struct(*[F.sum(name).alias(name) for name in amount_cols])
