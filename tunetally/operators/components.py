"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into the node with the smallest hash among itself and its neighbours. The graph
shrinks by a roughly constant factor, so even a long chain needs only a logarithmic number of iterations, and fully
contracted components drop out immediately.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunetally.operators.duplicates import with_representative
from tunetally.operators.joins import lookup_join
from tunetally.scratch import LoopCheckpointer, materialize, release


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component`` (the component's smallest node) from a two-column edge list.

    Nodes with only self-loops are excluded.
    """
    checkpointer, mappings = LoopCheckpointer(), []
    edges = checkpointer.store(_normalize_edges(edges.toDF("one", "other")))
    while not edges.isEmpty():
        mapping = materialize(_choose_leaders(edges, seed=len(mappings)))
        mappings.append(mapping)
        contracted = edges
        for endpoint in ("one", "other"):
            contracted = lookup_join(
                contracted,
                mapping.toDF(endpoint, f"{endpoint}_leader"),
                endpoint,
                skew_of=edges,
            )
        edges = checkpointer.store(
            _normalize_edges(
                contracted.select("one_leader", "other_leader").toDF("one", "other")
            )
        )

    # Compose the mappings from last (smallest) to first, so that the large tables are joined only once.
    labels = mappings[-1] if mappings else edges.toDF("node", "leader")
    for mapping in reversed(mappings[:-1]):
        resolved = lookup_join(
            mapping, labels.toDF("leader", "final"), "leader", "left"
        )
        labels = checkpointer.store(
            resolved.select("node", F.coalesce("final", "leader").alias("leader"))
        )
    components = with_representative(labels, "node", "leader", "component")
    release(*mappings)
    return components.select("node", "component")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    normalized = edges.where(F.col("one") != F.col("other"))
    normalized = normalized.select(
        F.least("one", "other").alias("one"), F.greatest("one", "other").alias("other")
    )
    return normalized.distinct()


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node_col: str) -> Column:
        return F.xxhash64(F.lit(seed), node_col)

    min_hash_node = F.when(
        hash_node("one") < hash_node("other"), F.col("one")
    ).otherwise(F.col("other"))
    candidates = edges.select(
        F.explode(F.array("one", "other")).alias("node"), min_hash_node.alias("winner")
    )
    return candidates.groupBy("node").agg(
        F.min_by("winner", hash_node("winner")).alias("leader")
    )
