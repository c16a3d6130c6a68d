"""Intermediate DataFrames shared by several jobs."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunetally.functions.dates import truncate_to_day, truncate_to_month
from tunetally.functions.money import line_revenue, sum_or_zero
from tunetally.functions.text import fill_unknown
from tunetally.operators.joins import lookup_join
from tunetally.scratch import materialize
from tunetally.sources.store import Store

IS_DATED_PURCHASE = "customer_id IS NOT NULL AND invoice_date IS NOT NULL"


def revenue_per_track(lines: DataFrame) -> DataFrame:
    """Return ``line_count`` and exact ``total_revenue`` (null if no line has an amount) per ``track_id``.

    Aggregating before any join reduces the largest table to the catalogue's size and avoids skew from popular tracks.
    """
    return lines.groupBy("track_id").agg(
        F.count("*").alias("line_count"), F.sum(line_revenue()).alias("total_revenue")
    )


def spend_per_customer(invoices: DataFrame) -> DataFrame:
    """Return exact ``total_revenue`` (null if no invoice has a total) and ``purchase_count`` per ``customer_id``."""
    return invoices.groupBy("customer_id").agg(
        F.sum("total").alias("total_revenue"), F.count("*").alias("purchase_count")
    )


def monthly_revenue(invoices: DataFrame) -> DataFrame:
    """Aggregate dated invoices to ``invoice_count`` and exact ``revenue`` by ``billing_country``, ``month_start``."""
    dated = invoices.where(F.col("invoice_date").isNotNull())
    grouped = dated.groupBy(
        "billing_country", truncate_to_month("invoice_date").alias("month_start")
    )
    return grouped.agg(
        F.count("*").alias("invoice_count"), sum_or_zero("total").alias("revenue")
    )


def home_countries(store: Store) -> DataFrame:
    """Return each customer's ``customer_id``, ``country`` (Unknown if missing) and source row count (``copies``)."""
    return (
        store["store_customers"]
        .groupBy("customer_id", fill_unknown("country"))
        .agg(F.count("*").alias("copies"))
    )


def dated_purchases(store: Store) -> DataFrame:
    """Return the deduplicated invoices that have a customer and a date."""
    return store.once("invoices", where=IS_DATED_PURCHASE)


def buyer_profiles(store: Store) -> DataFrame:
    """Return each buyer's ``total_revenue``, ``purchase_count`` and ``recency_days`` as of the store's last sale."""
    buyers = dated_purchases(store).groupBy("customer_id")
    buyers = materialize(
        buyers.agg(
            sum_or_zero("total").alias("total_revenue"),
            F.count("*").alias("purchase_count"),
            F.max(truncate_to_day("invoice_date")).alias("last_day"),
        )
    )
    last_sale_date = F.lit(
        buyers.agg(F.max("last_day").cast("string")).first()[0]
    ).cast("date")
    return buyers.withColumn(
        "recency_days", F.datediff(last_sale_date, "last_day")
    ).drop("last_day")


def with_artist(store: Store, tracks: DataFrame, how: str = "inner") -> DataFrame:
    """Join album and artist columns onto ``tracks``. An inner join drops tracks that lack either."""
    return lookup_join(
        tracks,
        lookup_join(store["albums"], store["artists"], "artist_id", how),
        "album_id",
        how,
    )


def track_genres(store: Store) -> DataFrame:
    """Return ``track_id`` and ``genre_id`` for tracks whose genre exists."""
    return lookup_join(
        store["tracks"].select("track_id", "genre_id"),
        store["genres"],
        "genre_id",
        "left_semi",
    )


def genre_sales(store: Store, lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return each line's ``genre_id`` and invoice columns, dropping lines with no matching track, genre or invoice.

    ``invoices`` must have one row per ``invoice_id``.
    """
    hot_keys = partial(store.hot_keys, "invoice_lines")
    sales = lookup_join(
        lines.select("invoice_id", "track_id"),
        track_genres(store),
        "track_id",
        skew_of=hot_keys("track_id"),
    )
    return lookup_join(
        sales.drop("track_id"), invoices, "invoice_id", skew_of=hot_keys("invoice_id")
    )


def invoice_buyers(store: Store) -> DataFrame:
    """Return ``invoice_id`` and ``customer_id`` for the deduplicated invoices that have a customer."""
    return store.once("invoices", where="customer_id IS NOT NULL").select(
        "invoice_id", "customer_id"
    )


def genre_buyers(store: Store) -> DataFrame:
    """Return ``genre_id`` and ``customer_id`` for each sale line, excluding refunds. Pairs are not deduplicated."""
    sale_lines = store["invoice_lines"].where(F.col("quantity") > 0)
    return genre_sales(store, sale_lines, invoice_buyers(store)).select(
        "genre_id", "customer_id"
    )


def playlist_entries(
    store: Store, playlists: DataFrame | None = None, tracks: DataFrame | None = None
) -> DataFrame:
    """Return the deduplicated playlist entries, inner-joined to ``playlists`` and ``tracks``."""
    playlists = (
        store["playlists"].select("playlist_id") if playlists is None else playlists
    )
    tracks = store["tracks"].select("track_id") if tracks is None else tracks
    hot_keys = partial(store.hot_keys, "playlist_tracks")
    entries = lookup_join(
        store.once("playlist_tracks"),
        playlists,
        "playlist_id",
        skew_of=hot_keys("playlist_id"),
    )
    return lookup_join(entries, tracks, "track_id", skew_of=hot_keys("track_id"))
