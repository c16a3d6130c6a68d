"""Customer segmentation and artist community detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetally.functions.labels import DEFAULT_SPEND_BANDS, SpendBands
from tunetally.functions.money import reported
from tunetally.operators.communities import find_communities
from tunetally.operators.joins import lookup_join
from tunetally.operators.kmeans import refine_clusters, standardize
from tunetally.reports.measures import buyer_profiles, with_artist
from tunetally.scratch import materialize
from tunetally.sources.store import Source, Store


def cluster_customers(
    spark: SparkSession, source: Source, bands: SpendBands = DEFAULT_SPEND_BANDS
) -> DataFrame:
    """Cluster buyers into three segments by spend, frequency and recency, numbered from 1 by ascending mean spend.

    K-means is initialized from the fixed spend segments and can only improve on them. Duplicate rows count once.
    """
    buyers = buyer_profiles(Store(spark, source))
    spend = F.col("total_revenue")
    raw_features = [
        F.log1p(F.greatest(spend, F.lit(0))),
        F.log("purchase_count"),
        F.col("recency_days"),
    ]
    features = dict(
        zip(["spend", "frequency", "recency"], standardize(buyers, raw_features))
    )
    points = materialize(buyers.withColumns(features))

    fixed_segment = (spend >= bands.medium).cast("int") + (spend >= bands.high).cast(
        "int"
    )
    clustered = points.withColumn(
        "cluster", refine_clusters(points, list(features), fixed_segment, k=3)
    )
    means = (
        clustered.groupBy("cluster")
        .agg(F.avg(spend).alias("mean"))
        .orderBy("mean", "cluster")
        .take(3)
    )
    clusters_by_spend = F.lit([row.cluster for row in means]).cast("array<int>")
    cluster_id = (
        F.array_position(clusters_by_spend, F.col("cluster"))
        .cast("int")
        .alias("cluster_id")
    )
    return clustered.select(
        "customer_id",
        reported("total_revenue"),
        "purchase_count",
        "recency_days",
        cluster_id,
    )


def artist_communities(spark: SparkSession, source: Source) -> DataFrame:
    """Group artists into communities whose tracks co-occur in playlists more often than expected by chance.

    A community is identified by its smallest ``artist_id``. ``loyalty`` is the fraction of an artist's playlist entries
    that are in their community's playlists. An artist in no playlist forms a singleton community with null loyalty.
    """
    store = Store(spark, source)
    track_artists = with_artist(store, store["tracks"]).select("track_id", "artist_id")
    entries = lookup_join(
        store.once("playlist_tracks"),
        track_artists,
        "track_id",
        skew_of=store["playlist_tracks"],
    )
    edges = entries.groupBy("artist_id", "playlist_id").count()
    members = find_communities(
        edges, "artist_id", "playlist_id", "count"
    ).withColumnRenamed("member", "artist_id")
    communities = members.groupBy("label").agg(
        F.min("artist_id").alias("first"), F.count("*").alias("size")
    )
    artists = store["artists"].join(
        lookup_join(members, communities, "label"), "artist_id", "left"
    )
    return artists.select(
        "artist_id",
        "artist_name",
        F.coalesce("first", "artist_id").alias("community_id"),
        F.coalesce("size", F.lit(1)).alias("community_size"),
        "loyalty",
    )
