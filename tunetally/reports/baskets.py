"""Market basket analysis. Only lines with a positive quantity are included, and duplicate lines are ignored."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetally.functions.money import safe_divide, sum_or_zero
from tunetally.operators.cooccurrence import frequent_pairs
from tunetally.operators.joins import lookup_join
from tunetally.operators.tasks import small_tasks
from tunetally.reports.measures import genre_buyers
from tunetally.scratch import materialize
from tunetally.session import shuffle_partitions
from tunetally.sources.store import Source, Store


def whole_album_purchases(spark: SparkSession, source: Source) -> DataFrame:
    """For each album with at least two tracks, count the invoices containing any of them and all of them."""
    store = Store(spark, source)
    tracks = store["tracks"].select("track_id", "album_id").dropna()
    albums = (
        tracks.groupBy("album_id")
        .agg(F.count("*").alias("track_count"))
        .where(F.col("track_count") >= 2)
    )
    albums = albums.join(store["albums"], "album_id", "left_semi")
    purchased_tracks = lookup_join(
        _basket_items(store), tracks, "track_id", skew_of=store["invoice_lines"]
    )
    tracks_per_invoice = purchased_tracks.groupBy("album_id", "invoice_id").agg(
        F.count("*").alias("held")
    )
    histogram = tracks_per_invoice.groupBy("album_id", "held").agg(
        F.count("*").alias("invoices")
    )
    counts = (
        albums.join(histogram, "album_id", "left")
        .groupBy("album_id", "track_count")
        .agg(
            sum_or_zero("invoices").alias("invoice_count"),
            sum_or_zero(
                F.when(F.col("held") == F.col("track_count"), F.col("invoices"))
            ).alias("whole_count"),
        )
    )
    return counts.withColumn("whole_share", safe_divide("whole_count", "invoice_count"))


def tracks_bought_together(
    spark: SparkSession, source: Source, min_baskets: int = 5
) -> DataFrame:
    """Return track pairs that co-occur on at least ``min_baskets`` invoices, with their lift, for cross-selling."""
    store = Store(spark, source)
    with small_tasks(spark, store["invoice_lines"]):
        pairs = materialize(
            frequent_pairs(_basket_items(store), "invoice_id", "track_id", min_baskets)
        )
    return pairs.toDF("track_id", "other_track_id", "basket_count", "lift")


def frequent_genre_sets(
    spark: SparkSession, source: Source, min_percent: int = 5
) -> DataFrame:
    """Return itemsets of two or more genres purchased by at least ``min_percent`` percent of buyers, for bundling."""
    genres_by_buyer = (
        genre_buyers(Store(spark, source)).distinct().groupBy("customer_id")
    )
    baskets = genres_by_buyer.agg(
        F.sort_array(F.collect_list("genre_id")).alias("items")
    )
    # FP-growth merges one tree per input task. Co-locating identical baskets makes the total tree size scale with
    # the number of distinct baskets, which is bounded by the genre table, rather than with the number of buyers.
    baskets = materialize(
        baskets.repartitionByRange("items", "customer_id").select("items")
    )
    buyer_count = baskets.count()
    min_buyers = max(-(-buyer_count * min_percent // 100), 1)
    # Subtract 0.5 so that floating-point error cannot round the minimum count up to the next integer.
    min_support = (min_buyers - 0.5) / max(buyer_count, 1)
    itemsets = (
        FPGrowth(minSupport=min_support, numPartitions=shuffle_partitions(spark))
        .fit(baskets)
        .freqItemsets
    )
    return itemsets.where(F.size("items") >= 2).select(
        F.array_join(F.array_sort("items").cast("array<string>"), ",").alias(
            "genre_ids"
        ),
        F.size("items").alias("set_size"),
        F.col("freq").alias("buyer_count"),
        safe_divide("freq", F.lit(buyer_count)).alias("buyer_share"),
    )


def _basket_items(store: Store) -> DataFrame:
    purchase_lines = store["invoice_lines"].where(
        "quantity > 0 AND invoice_id IS NOT NULL AND track_id IS NOT NULL"
    )
    return purchase_lines.select("invoice_id", "track_id").distinct()
