"""Community detection by label propagation on a bipartite graph of members and groups.

Groups and members alternately move to the community that most increases bipartite modularity (Barber, Physical Review
E 76, 2007). An update never lowers modularity, so the search cannot oscillate. Member pairs are never generated, and a
group containing every member favours no community, so one huge group neither adds cost nor merges communities.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunetally.operators.joins import lookup_join, repeated_lookup
from tunetally.scratch import LoopCheckpointer, materialize, release


def find_communities(
    edges: DataFrame,
    member_col: str,
    group_col: str,
    weight_col: str,
    min_gain: float = 0.01,
) -> DataFrame:
    """Return each ``member``, its community ``label`` and ``loyalty``, the fraction of its weight in that community.

    ``edges`` must contain distinct (member, group) pairs. Iteration stops when updating both sides gives a relative
    modularity gain of at most ``min_gain``.
    """
    edges = materialize(
        edges.select(member_col, group_col, weight_col).toDF(
            "member", "group", "weight"
        )
    )
    strengths = {
        side: edges.groupBy(side).agg(F.sum("weight").alias("strength"))
        for side in ("member", "group")
    }
    enriched_edges = edges
    for side, strength in strengths.items():
        enriched_edges = lookup_join(
            enriched_edges, strength.toDF(side, f"{side}_strength"), side, skew_of=edges
        )
    enriched_edges = materialize(enriched_edges)
    total_weight = edges.agg(F.sum("weight")).first()[0] or 1
    checkpointer = LoopCheckpointer()

    def update_labels(
        side: str, neighbours: DataFrame, join_edges: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Assign each node on ``side`` the label with the highest modularity gain (observed minus expected weight)."""
        label_shares = neighbours.groupBy("label").agg(
            (F.sum("strength") / total_weight).alias("mass")
        )
        candidates = join_edges(
            lookup_join(
                neighbours.drop("strength", "gain", "inside"), label_shares, "label"
            )
        )
        votes = candidates.groupBy(side, "label").agg(
            F.sum("weight").alias("inside"),
            F.max(f"{side}_strength").alias("strength"),
            F.max("mass").alias("mass"),
        )
        gain = F.col("inside") - F.col("strength") * F.col("mass")
        best = F.max(F.struct(gain.alias("gain"), "label", "inside", "strength"))
        return checkpointer.store(
            votes.groupBy(side).agg(best.alias("best")).select(side, "best.*")
        )

    members = strengths["member"].withColumn("label", F.col("member"))
    modularity = 0.0
    with repeated_lookup(enriched_edges, "member") as join_on_member, repeated_lookup(
        enriched_edges, "group"
    ) as join_on_group:
        while True:
            members = update_labels(
                "member", update_labels("group", members, join_on_member), join_on_group
            )
            previous_modularity, modularity = (
                modularity,
                (members.agg(F.sum("gain")).first()[0] or 0) / total_weight,
            )
            if modularity - previous_modularity <= max(min_gain * modularity, 1e-9):
                break
    release(edges, enriched_edges)
    return members.select(
        "member", "label", (F.col("inside") / F.col("strength")).alias("loyalty")
    )
