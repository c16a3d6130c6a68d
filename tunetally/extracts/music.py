"""Track, album, artist and playlist extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetally.functions.money import safe_divide, reported
from tunetally.operators.ranking import top_rows_per_group
from tunetally.reports.measures import playlist_entries, revenue_per_track
from tunetally.schema import MONEY
from tunetally.sources.store import Source, Store


def partner_feed(spark: SparkSession, source: Source) -> DataFrame:
    """Return the price list with columns renamed for product feeds."""
    column_mapping = {"track_id": "sku", "track_name": "title", "unit_price": "price"}
    return (
        Store(spark, source)["tracks"]
        .select(*column_mapping)
        .withColumnsRenamed(column_mapping)
    )


def half_price_list(spark: SparkSession, source: Source) -> DataFrame:
    """Return prices for a half-price sale, rounded half-even to the cent to avoid rounding bias."""
    sale_price = F.bround(F.col("unit_price") / 2, 2).cast(MONEY)
    return Store(spark, source)["tracks"].select(
        "track_id", "unit_price", sale_price.alias("sale_price")
    )


def track_bitrates(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each track's bitrate in kbit/s to help identify badly encoded files."""
    tracks_df = Store(spark, source)["tracks"].select(
        "track_id", "size_bytes", "duration_ms"
    )
    return tracks_df.withColumn(
        "kbit_per_second", safe_divide("size_bytes", "duration_ms") * 8
    )


def track_length_histogram(spark: SparkSession, source: Source) -> DataFrame:
    """Count tracks by duration, rounded down to whole minutes."""
    minutes = F.floor(F.col("duration_ms") / 60_000).alias("minutes")
    return (
        Store(spark, source)["tracks"]
        .groupBy(minutes)
        .agg(F.count("*").alias("track_count"))
    )


def tracks_per_album(spark: SparkSession, source: Source) -> DataFrame:
    """Count tracks per album id."""
    return (
        Store(spark, source)["tracks"]
        .groupBy("album_id")
        .agg(F.count("*").alias("track_count"))
    )


def credited_tracks_per_genre(spark: SparkSession, source: Source) -> DataFrame:
    """Count tracks with a non-null composer per genre."""
    return (
        Store(spark, source)["tracks"]
        .groupBy("genre_id")
        .agg(F.count("composer").alias("credited_count"))
    )


def mean_duration_per_genre(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the mean track duration per genre."""
    return (
        Store(spark, source)["tracks"]
        .groupBy("genre_id")
        .agg(F.avg("duration_ms").alias("mean_duration_ms"))
    )


def catalogue_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return every catalogue track with its revenue, which is null for unsold tracks."""
    store = Store(spark, source)
    tracks_df = store["tracks"].join(
        revenue_per_track(store["invoice_lines"]), "track_id", "left"
    )
    return tracks_df.select("track_id", "track_name", reported("total_revenue"))


def album_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Sum the revenue of sold tracks per album id."""
    by_album = _get_sold_tracks(Store(spark, source)).groupBy("album_id")
    return by_album.agg(F.sum("total_revenue").cast("double").alias("total_revenue"))


def album_highlights(spark: SparkSession, source: Source) -> DataFrame:
    """Return the track with the most invoice lines per album, including ties."""
    sold_tracks_df = (
        _get_sold_tracks(Store(spark, source))
        .select("album_id", "track_id", "line_count")
        .dropna()
    )
    return top_rows_per_group(sold_tracks_df, ["album_id"], "line_count")


def artist_index(spark: SparkSession, source: Source) -> DataFrame:
    """Return all artists sorted by name in code point order."""
    return Store(spark, source)["artists"].orderBy("artist_name", "artist_id")


def distinct_playlist_entries(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct pairs of playlist id and track id."""
    return Store(spark, source).once("playlist_tracks")


def playlist_contents(spark: SparkSession, source: Source) -> DataFrame:
    """Return the names of the tracks in each playlist."""
    store = Store(spark, source)
    entries_df = playlist_entries(
        store, store["playlists"], store["tracks"].select("track_id", "track_name")
    )
    return entries_df.select("playlist_id", "playlist_name", "track_id", "track_name")


def _get_sold_tracks(store: Store) -> DataFrame:
    return revenue_per_track(store["invoice_lines"]).join(store["tracks"], "track_id")
