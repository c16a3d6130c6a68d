"""Playlist reports. Entries are deduplicated, and tracks missing from the catalogue are excluded."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetally.functions.money import or_zero, to_double_or_zero
from tunetally.functions.text import null_if_empty
from tunetally.operators.duplicates import set_fingerprint, with_representative
from tunetally.operators.random_walk import random_walk_scores
from tunetally.operators.set_similarity import similar_sets
from tunetally.operators.tasks import small_tasks
from tunetally.reports.measures import playlist_entries, revenue_per_track
from tunetally.sources.store import Source, Store


def playlist_report(spark: SparkSession, source: Source) -> DataFrame:
    """Return each playlist's tracks with composer and store-wide revenue, sorted by playlist name and track name.

    Invoice lines are not deduplicated. A track's full revenue appears in every playlist that contains it, so the
    column does not sum to the store's total sales.
    The SQL equivalent is the view of the same name in :mod:`tunetally.plans.sql_views`.
    """
    ordered = _entries_with_revenue(Store(spark, source)).orderBy(
        "playlist_name", "track_name", "playlist_id", "track_id"
    )
    return ordered.drop("track_id")


def unordered_playlist_report(store: Store) -> DataFrame:
    """Return the rows of :func:`playlist_report` unsorted, for outputs that do not preserve row order."""
    return _entries_with_revenue(store).drop("track_id")


def _entries_with_revenue(store: Store) -> DataFrame:
    tracks = store["tracks"].join(
        revenue_per_track(store["invoice_lines"]), "track_id", "left"
    )
    tracks = tracks.select(
        "track_id",
        null_if_empty("track_name"),
        null_if_empty("composer"),
        to_double_or_zero("total_revenue").alias("track_revenue"),
    )
    playlists = store["playlists"].select("playlist_id", null_if_empty("playlist_name"))
    entries = playlist_entries(store, playlists, tracks)
    return entries.select(
        "playlist_id",
        "playlist_name",
        "track_name",
        "composer",
        "track_revenue",
        "track_id",
    )


def playlist_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return each playlist's track counts, duration and revenue, and the first playlist with an identical track set.

    Invoice lines are deduplicated. ``same_tracks_as`` is null for an empty playlist.
    """
    store = Store(spark, source)
    tracks = store["tracks"].select("track_id", "duration_ms")
    tracks = tracks.join(
        revenue_per_track(store.once("invoice_lines")), "track_id", "left"
    )
    playlist_stats = (
        playlist_entries(store, tracks=tracks)
        .groupBy("playlist_id")
        .agg(
            F.count("*").alias("track_count"),
            F.count_if(F.col("line_count").isNull()).alias("unsold_count"),
            F.sum("duration_ms").alias("duration_ms"),
            F.sum("total_revenue").alias("track_revenue"),
            set_fingerprint("track_id").alias("contents"),
        )
    )
    playlist_stats = with_representative(
        playlist_stats, "playlist_id", "contents", "same_tracks_as"
    )
    playlists = store["playlists"].join(playlist_stats, "playlist_id", "left")
    metric_cols = map(or_zero, ["track_count", "unsold_count", "duration_ms"])
    return playlists.select(
        "playlist_id",
        *metric_cols,
        to_double_or_zero("track_revenue"),
        "same_tracks_as"
    )


def similar_playlists(
    spark: SparkSession,
    source: Source,
    min_similarity: float = 0.7,
    min_tracks: int = 5,
    exact: bool = False,
) -> DataFrame:
    """Return the playlist pairs whose track sets have a Jaccard similarity of at least ``min_similarity``.

    Reported values are exact. A non-identical pair is missed with probability at most 1 in 10,000, at any data size.
    With ``exact`` no pair is missed, but the cost is quadratic in the number of playlists with only popular tracks.
    """
    store = Store(spark, source)
    with small_tasks(spark, store["playlist_tracks"], store["tracks"]):
        entries = playlist_entries(store)
        pairs = similar_sets(
            entries,
            "playlist_id",
            "track_id",
            Fraction(str(min_similarity)),
            min_tracks,
            exact,
        )
    return pairs.toDF("playlist_id", "other_playlist_id", "shared_tracks", "similarity")


def playlist_track_centrality(
    spark: SparkSession, source: Source, damping: float = 0.85
) -> DataFrame:
    """Return each track's PageRank in the playlist-track graph, a popularity measure independent of sales.

    Each random walk step picks one of the current track's playlists and then one of its tracks or, with probability
    ``1 - damping``, jumps to any track in the graph. The score is the stationary probability, scaled to a mean of 1.
    """
    scores = random_walk_scores(
        playlist_entries(Store(spark, source)), "playlist_id", "track_id", damping
    )
    return scores.toDF("track_id", "playlist_count", "score")
