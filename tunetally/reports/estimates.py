"""Approximate reports that use fixed-size sketches to avoid shuffling every buyer or invoice line."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetally.functions.money import sum_or_zero
from tunetally.operators.ordered import Ordered
from tunetally.reports.measures import (
    IS_DATED_PURCHASE,
    genre_buyers,
    home_countries,
    spend_per_customer,
)
from tunetally.sources.store import Source, Store

# A theta sketch retains the 2**15 smallest hashes. It is exact up to that many buyers, has a standard error of
# 0.55% above that, and is independent of row order.
_SKETCH_LG_K = 15

# A scan produces one sketch per task. Merge them into this many buckets first so that no task has to merge them all.
_MERGE_BUCKETS = 64


def approx_buyers_by_country(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct buyers by billing country and year, with subtotals that count each buyer once.

    Subtotals are unions of the finest-grained sketches, so invoices are scanned and hashed only once.
    """
    invoices = Store(spark, source)["invoices"].where(IS_DATED_PURCHASE)
    partial_sketches = invoices.groupBy(
        "billing_country", F.year("invoice_date").alias("sale_year"), _merge_bucket()
    ).agg(
        F.count("*").alias("rows"),
        F.theta_sketch_agg("customer_id", _SKETCH_LG_K).alias("buyers"),
    )
    cube = partial_sketches.cube("billing_country", "sale_year").agg(
        F.get(
            F.lit(["country_year", "country", "year", "all"]),
            F.grouping_id().cast("int"),
        ).alias("grain"),
        F.sum("rows").alias("invoice_rows"),
        F.theta_sketch_estimate(F.theta_union_agg("buyers", _SKETCH_LG_K)).alias(
            "approx_buyers"
        ),
    )
    return cube.select(
        "grain", "billing_country", "sale_year", "invoice_rows", "approx_buyers"
    )


def approx_spend_quantiles(
    spark: SparkSession,
    source: Source,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate percentiles of buyer spend by home country, to evaluate the segment thresholds.

    Each estimate is an observed spend value with a rank error of at most 0.1%. Duplicate rows are counted once.
    """
    store = Store(spark, source)
    spend = spend_per_customer(store.once("invoices")).where(
        F.col("total_revenue").isNotNull()
    )
    quantiles = F.percentile_approx(
        F.col("total_revenue").cast("double"), [p / 100 for p in percentiles], 1000
    )
    buyers = home_countries(store).join(spend, "customer_id")
    country_stats = buyers.groupBy("country").agg(
        F.count("*").alias("buyer_count"), quantiles.alias("spends")
    )
    exploded = country_stats.select(
        "country",
        "buyer_count",
        F.posexplode("spends").alias("position", "approx_spend"),
    )
    percentile = F.get(F.lit(list(percentiles)), F.col("position")).alias("percentile")
    return exploded.select("country", percentile, "buyer_count", "approx_spend")


def approx_best_sellers(
    spark: SparkSession, source: Source, one_in: int = 500
) -> DataFrame:
    """Return heavy hitters: tracks on at least ``1 / one_in`` of invoice lines. Duplicate rows are included.

    A heavy hitter must reach that share in at least one bucket, where a frequent-items sketch detects it because the
    sketch never undercounts. A second scan counts only these candidates, at most about ``one_in`` per bucket.
    Neither scan therefore shuffles more than a few thousand rows per task, regardless of catalogue size.
    """
    lines = (
        Store(spark, source)["invoice_lines"]
        .select("track_id")
        .where(F.col("track_id").isNotNull())
    )
    top_items = F.call_function(
        "approx_top_k", F.col("track_id"), F.lit(2 * one_in), F.lit(10 * one_in)
    )
    buckets = lines.groupBy(_merge_bucket()).agg(
        top_items.alias("commonest"), F.count("*").alias("lines")
    )
    frequent_items = buckets.select("lines", F.inline("commonest")).where(
        F.col("count") * one_in >= F.col("lines")
    )
    candidate_ids = [
        row.item for row in frequent_items.select("item").distinct().collect()
    ]
    candidate_col = F.when(
        F.col("track_id").isin(candidate_ids), F.col("track_id")
    ).alias("track_id")
    counts = lines.groupBy(candidate_col).agg(F.count("*").alias("approx_lines"))
    counts = counts.withColumn(
        "all_lines", counts.agg(sum_or_zero("approx_lines")).scalar()
    )
    return counts.where(
        F.col("track_id").isNotNull()
        & (F.col("approx_lines") * one_in >= F.col("all_lines"))
    )


def approx_genre_audience_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the size of the union and intersection of buyers for every pair of genres.

    Each genre's buyers are aggregated into one sketch before the join, which avoids a buyer-level self-join.
    """
    sketches = genre_buyers(Store(spark, source)).groupBy("genre_id")
    sketches = sketches.agg(
        F.theta_sketch_agg("customer_id", _SKETCH_LG_K).alias("buyers")
    )
    indexed = Ordered.by(sketches, ["genre_id"]).running(position=F.lit(1)).rows()
    other_sketches = indexed.where(F.col("position") > 1).select(
        F.col("genre_id").alias("other_genre_id"),
        F.col("buyers").alias("other_buyers"),
        F.explode(F.sequence(F.lit(1), F.col("position") - 1)).alias("position"),
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("buyers", "other_buyers", _SKETCH_LG_K)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("buyers", "other_buyers")
    )
    pairs = indexed.join(other_sketches, "position").withColumn(
        "approx_either", union_size
    )
    return pairs.select(
        "genre_id",
        "other_genre_id",
        "approx_either",
        F.least(intersection_size, "approx_either").alias("approx_both"),
    )


def _merge_bucket() -> Column:
    return (F.spark_partition_id() % _MERGE_BUCKETS).alias("lot")
