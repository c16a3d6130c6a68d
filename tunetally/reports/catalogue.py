"""Catalogue sales reports by artist, composer and track. Duplicate rows are counted once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetally.functions.money import (
    line_revenue,
    or_zero,
    safe_divide,
    reported,
    rounded_ratio,
    sum_or_zero,
)
from tunetally.functions.text import normalize_text
from tunetally.operators.joins import lookup_join
from tunetally.operators.quantiles import with_rank
from tunetally.reports.measures import revenue_per_track
from tunetally.scratch import materialize
from tunetally.sources.store import Source, Store


def artist_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return each artist's album, track and sold-track counts, revenue and revenue rank. Ties share a rank."""
    store = Store(spark, source)
    tracks = store["tracks"].join(
        revenue_per_track(store.once("invoice_lines")), "track_id", "left"
    )
    album_totals = tracks.groupBy("album_id").agg(
        F.count("*").alias("track_count"),
        F.count("line_count").alias("sold_track_count"),
        F.sum("total_revenue").alias("total_revenue"),
    )
    sum_cols = ["track_count", "sold_track_count", "total_revenue"]
    albums = store["albums"].join(album_totals, "album_id", "left").groupBy("artist_id")
    artist_totals = albums.agg(
        F.count("*").alias("album_count"),
        *[F.sum(name).alias(name) for name in sum_cols]
    )
    artists = store["artists"].join(artist_totals, "artist_id", "left")
    artists = materialize(
        artists.select(
            "artist_id", "artist_name", *map(or_zero, ["album_count", *sum_cols])
        )
    )
    return with_rank(artists, "total_revenue", "revenue_rank").withColumn(
        "total_revenue", reported("total_revenue")
    )


def unsold_tracks(spark: SparkSession, source: Source) -> DataFrame:
    """Return tracks with no invoice lines and their playlist counts, to help decide what to promote or retire."""
    store = Store(spark, source)
    unsold = store["tracks"].join(
        store["invoice_lines"].select("track_id").distinct(), "track_id", "left_anti"
    )
    playlists = store["playlists"].select("playlist_id")
    playlist_tracks = lookup_join(
        store["playlist_tracks"], playlists, "playlist_id", "left_semi"
    )
    playlist_counts = playlist_tracks.groupBy("track_id").agg(
        F.count_distinct("playlist_id").alias("playlist_count")
    )
    unsold_with_counts = unsold.join(playlist_counts, "track_id", "left")
    enriched = lookup_join(
        unsold_with_counts, store["genres"], "genre_id", "left", skew_of=store["tracks"]
    )
    return enriched.select(
        "track_id", "track_name", "genre_name", or_zero("playlist_count")
    )


def composer_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return each composer's track count, total track revenue and equal share of that revenue, for royalties.

    Credits are split on commas, slashes and ampersands and compared case-insensitively. Each share is rounded to cents.
    """
    store = Store(spark, source)
    composer_names = F.transform(
        F.split("composer", "[,/&]"), lambda name: normalize_text(name)
    )
    track_composers = store["tracks"].select(
        "track_id", F.array_distinct(F.array_remove(composer_names, "")).alias("names")
    )
    tracks = track_composers.join(
        revenue_per_track(store.once("invoice_lines")), "track_id", "left"
    )
    tracks = tracks.select(
        "names", F.size("names").alias("name_count"), or_zero("total_revenue")
    )
    composer_credits = tracks.select(
        F.explode("names").alias("composer_name"), "name_count", "total_revenue"
    )
    return composer_credits.groupBy("composer_name").agg(
        F.count("*").alias("track_count"),
        F.sum("total_revenue").cast("double").alias("credited_revenue"),
        F.sum(rounded_ratio("total_revenue", "name_count"))
        .cast("double")
        .alias("shared_revenue"),
    )


def refund_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Return units sold, units refunded and refund amounts by genre and media type, to identify dissatisfaction."""
    store = Store(spark, source)
    quantity = F.col("quantity")
    metrics = {
        "units_sold": F.when(quantity > 0, quantity),
        "units_refunded": F.when(quantity < 0, -quantity.cast("long")),
        "paid_back": F.when(quantity < 0, -line_revenue()),
    }
    lines = store.once("invoice_lines").withColumns(metrics)
    agg_exprs = [sum_or_zero(name).alias(name) for name in metrics]
    track_totals = (
        lines.groupBy("track_id").agg(*agg_exprs).join(store["tracks"], "track_id")
    )
    genre_media_totals = track_totals.groupBy("genre_id", "media_type_id").agg(
        *agg_exprs
    )
    refund_rate = safe_divide("units_refunded", "units_sold")
    return genre_media_totals.withColumns(
        {"paid_back": reported("paid_back"), "refund_rate": refund_rate}
    )
