"""Exact co-occurrence counts for frequent item pairs.

Enumerating every basket's pairs is quadratic in the size of the largest basket, and can be avoided. If a pair occurs
in ``s`` baskets, the smallest of them is not among the ``s - 1`` largest baskets of either item. Each item therefore
defers that many large baskets. Candidate pairs come from the remaining entries, and deferred baskets are probed only
for pairs that can still reach ``s``. This is the prefix filter of Chaudhuri, Ganti and Kaushik (ICDE 2006).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunetally.operators.joins import lookup_join, tiled_join
from tunetally.operators.ranking import top_k_per_group
from tunetally.operators.skew import HotKeys
from tunetally.scratch import materialize


def frequent_pairs(
    entries: DataFrame,
    basket_col: str,
    item_col: str,
    min_support: int,
    large_basket_size: int = 100,
) -> DataFrame:
    """Return pairs ``left`` < ``right`` with their ``basket_count`` and ``lift``, given distinct (basket, item) rows.

    Baskets larger than ``large_basket_size`` may be deferred. This affects performance only, not the result.
    """
    entries = materialize(entries.select(basket_col, item_col).toDF("basket", "item"))
    hot_items = HotKeys(entries, "item")
    basket_sizes = materialize(
        entries.groupBy("basket").agg(F.count("*").alias("size"))
    )
    large_basket_entries = lookup_join(
        entries,
        materialize(basket_sizes.where(F.col("size") > large_basket_size)),
        "basket",
    )
    items = materialize(_frequent_items(entries, large_basket_entries, min_support))

    prefix_entries = lookup_join(entries, items, "item", skew_of=hot_items).where(
        ~F.array_contains("aside", F.col("basket"))
    )
    prefix_entries = materialize(
        prefix_entries.select("basket", "item", F.size("aside").alias("spare"))
    )
    pairs = tiled_join(
        *[
            prefix_entries.toDF("basket", side, f"{side}_spare")
            for side in ("left", "right")
        ],
        "basket",
    )
    pairs = (
        pairs.where(F.col("left") < F.col("right"))
        .groupBy("left", "right")
        .agg(
            F.count("*").alias("counted"),
            F.max(F.col("left_spare") + F.col("right_spare")).alias("spare"),
        )
        .where(F.col("counted") + F.col("spare") >= min_support)
    )
    for side in ("left", "right"):
        pairs = lookup_join(
            pairs,
            items.toDF(side, f"{side}_support", f"{side}_aside"),
            side,
            skew_of=hot_items,
        )

    support_product = F.col("left_support").cast("double") * F.col("right_support")
    lift = F.col("basket_count").cast("double") * basket_sizes.count() / support_product
    return _add_large_basket_counts(pairs, large_basket_entries, min_support).select(
        "left", "right", "basket_count", lift.alias("lift")
    )


def _frequent_items(
    entries: DataFrame, large_basket_entries: DataFrame, min_support: int
) -> DataFrame:
    """Return each frequent ``item`` with its basket count (``support``) and deferred baskets (``aside``)."""
    support = (
        entries.groupBy("item")
        .agg(F.count("*").alias("support"))
        .where(F.col("support") >= min_support)
    )
    largest_baskets = top_k_per_group(
        large_basket_entries, ["item"], "size", min_support - 1, ties=["basket"]
    )
    items = support.join(
        largest_baskets.groupBy("item").agg(F.collect_list("basket").alias("aside")),
        "item",
        "left",
    )
    return items.select(
        "item", "support", F.coalesce("aside", F.array()).alias("aside")
    )


def _add_large_basket_counts(
    pairs: DataFrame, large_basket_entries: DataFrame, min_support: int
) -> DataFrame:
    """Add deferred baskets: count those deferred by both items directly, and probe the rest for the other item."""

    def build_probe_keys(side: str, other_side: str) -> Column:
        exclusive_baskets = F.array_except(f"{side}_aside", f"{other_side}_aside")
        return F.transform(
            exclusive_baskets,
            lambda basket: F.struct(
                basket.alias("basket"), F.col(other_side).alias("item")
            ),
        )

    candidates = pairs.where(
        F.col("counted") + F.size(F.array_union("left_aside", "right_aside"))
        >= min_support
    )
    pair_cols = ["left", "right", "left_support", "right_support"]
    probes = candidates.select(
        *pair_cols,
        (
            F.col("counted") + F.size(F.array_intersect("left_aside", "right_aside"))
        ).alias("certain"),
        F.inline_outer(
            F.concat(
                build_probe_keys("left", "right"), build_probe_keys("right", "left")
            )
        ),
    )
    # Pairs with nothing to probe have null join keys and match no basket. Salt the item to avoid null-key skew.
    probes = probes.withColumn("item", F.coalesce("item", F.xxhash64("left", "right")))
    grouped = probes.join(large_basket_entries, ["basket", "item"], "left").groupBy(
        pair_cols
    )
    counts = grouped.agg((F.max("certain") + F.count("size")).alias("basket_count"))
    return counts.where(F.col("basket_count") >= min_support)
