"""Track and genre revenue reports. Revenue is price times quantity on the invoice lines, net of refunds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetally.functions.money import (
    line_revenue,
    or_zero,
    safe_divide,
    reported,
    sum_or_zero,
)
from tunetally.functions.text import null_if_empty
from tunetally.operators.ordered import Ordered
from tunetally.operators.ranking import top_k, top_k_joined
from tunetally.reports.measures import revenue_per_track, with_artist
from tunetally.sources.store import Source, Store


def track_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue for every invoiced track id, even if it is not in the catalogue. Duplicate rows are included."""
    revenue = revenue_per_track(Store(spark, source)["invoice_lines"])
    return revenue.select("track_id", reported("total_revenue").alias("track_revenue"))


def top_tracks(spark: SparkSession, source: Source, k: int = 10) -> DataFrame:
    """Return the top ``k`` tracks by revenue, with their artists.

    Duplicate rows are included. Tracks without an album or an artist are excluded before the limit is applied.
    """
    store = Store(spark, source)
    lookups = {
        "track_id": store["tracks"].select(
            "track_id", null_if_empty("track_name"), "album_id"
        ),
        "album_id": store["albums"].select("album_id", "artist_id"),
        "artist_id": store["artists"].select("artist_id", null_if_empty("artist_name")),
    }
    top_rows = top_k_joined(
        revenue_per_track(store["invoice_lines"]),
        lookups,
        "total_revenue",
        k,
        ties=["track_id"],
    )
    return top_rows.select("track_name", "artist_name", reported("total_revenue"))


def top_tracks_by_name(spark: SparkSession, source: Source, k: int = 10) -> DataFrame:
    """Return the top ``k`` songs by revenue, grouping tracks by track name and artist name.

    Duplicate rows are included. Tracks without an album or an artist are excluded.
    Also available as a SQL view of the same name; see :mod:`tunetally.plans.sql_views`.
    """
    store = Store(spark, source)
    group_cols = ["track_name", "artist_name"]
    track_sales = revenue_per_track(store["invoice_lines"]).join(
        with_artist(store, store["tracks"]), "track_id"
    )
    song_sales = track_sales.groupBy(*map(null_if_empty, group_cols)).agg(
        F.sum("total_revenue").alias("total_revenue")
    )
    return top_k(song_sales, "total_revenue", k, ties=group_cols).select(
        *group_cols, reported("total_revenue")
    )


def top_tracks_plain(spark: SparkSession, source: Source, k: int = 10) -> DataFrame:
    """Return the top ``k`` tracks by revenue for the best-seller chart, including tracks without an album.

    Duplicate rows are included. Revenue is 0 for a track whose line amounts are all null.
    """
    store = Store(spark, source)
    track_sales = revenue_per_track(store["invoice_lines"]).select(
        "track_id", or_zero("total_revenue")
    )
    track_names = store["tracks"].select("track_id", null_if_empty("track_name"))
    top_rows = top_k_joined(
        track_sales, {"track_id": track_names}, "total_revenue", k, ties=["track_id"]
    )
    return top_rows.select("track_id", reported("total_revenue"), "track_name")


def top_genres(spark: SparkSession, source: Source, k: int = 5) -> DataFrame:
    """Return the top ``k`` genres by revenue, grouped by id rather than name. Duplicate rows are included.

    Also available as a SQL view of the same name; see :mod:`tunetally.plans.sql_views`.
    """
    store = Store(spark, source)
    track_sales = revenue_per_track(store["invoice_lines"]).join(
        store["tracks"], "track_id"
    )
    genre_totals = track_sales.groupBy("genre_id").agg(
        F.sum("total_revenue").alias("total_revenue")
    )
    top_rows = top_k(
        genre_totals.join(store["genres"], "genre_id"),
        "total_revenue",
        k,
        ties=["genre_id"],
    )
    return top_rows.select(null_if_empty("genre_name"), reported("total_revenue"))


def track_abc_classes(
    spark: SparkSession,
    source: Source,
    head_percent: int = 80,
    middle_percent: int = 95,
) -> DataFrame:
    """Rank tracks with positive revenue, highest first, and classify them as head (A), middle (B) or long tail (C).

    A track's class depends on the cumulative revenue share of higher-ranked tracks. Duplicate rows are counted once.
    """
    track_sales = revenue_per_track(Store(spark, source).once("invoice_lines"))
    track_sales = track_sales.where("track_id IS NOT NULL AND total_revenue > 0")
    track_sales = track_sales.select(
        "track_id", "total_revenue", F.negative("total_revenue").alias("descending")
    )
    ordered = Ordered.by(track_sales, ["descending", "track_id"])
    grand_total = F.lit(ordered.rows().agg(sum_or_zero("total_revenue")).first()[0])
    ranked = ordered.running(
        revenue_rank=F.lit(1), cumulative=F.col("total_revenue")
    ).rows()
    scaled_prior_sum = (F.col("cumulative") - F.col("total_revenue")) * 100
    abc_class = (
        F.when(scaled_prior_sum < grand_total * head_percent, "A")
        .when(scaled_prior_sum < grand_total * middle_percent, "B")
        .otherwise("C")
    )
    return ranked.select(
        "track_id",
        reported("total_revenue").alias("track_revenue"),
        "revenue_rank",
        safe_divide("cumulative", grand_total).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def genre_media_revenue_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue and discounts from list price by genre and media type, with all subtotals.

    ``grain`` distinguishes subtotal nulls from null ids in the track data. Duplicate rows are counted once.
    """
    store = Store(spark, source)
    track_sales = (
        store.once("invoice_lines")
        .groupBy("track_id")
        .agg(
            F.count("*").alias("line_count"),
            F.sum("quantity").alias("units"),
            F.sum(F.when(F.col("unit_price").isNotNull(), F.col("quantity"))).alias(
                "priced_units"
            ),
            F.sum(line_revenue()).alias("revenue"),
        )
    )
    discount = F.col("unit_price") * F.col("priced_units") - F.col("revenue")
    cube = (
        track_sales.join(store["tracks"], "track_id")
        .cube("genre_id", "media_type_id")
        .agg(
            F.get(
                F.lit(["genre_media", "genre", "media", "all"]),
                F.grouping_id().cast("int"),
            ).alias("grain"),
            F.sum("line_count").alias("line_count"),
            sum_or_zero("units").alias("units"),
            sum_or_zero("revenue").cast("double").alias("revenue"),
            sum_or_zero(discount).cast("double").alias("reduction"),
        )
    )
    return cube.select(
        "grain",
        "genre_id",
        "media_type_id",
        "line_count",
        "units",
        "revenue",
        "reduction",
    )
