"""Streaming reports over invoices and invoice lines. Partial aggregation prevents skew from hot keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tunetally.functions.dates import truncate_to_day
from tunetally.functions.labels import DEFAULT_SPEND_BANDS, SpendBands
from tunetally.functions.money import reported, sum_or_zero
from tunetally.functions.text import null_if_empty
from tunetally.operators.joins import union_by_name
from tunetally.operators.ranking import top_k_per_group
from tunetally.reports.measures import revenue_per_track
from tunetally.scratch import materialize, output_folder, release
from tunetally.sources.store import Store
from tunetally.sources.versioned_table import VersionedTable
from tunetally.streaming.runtime import (
    AVAILABLE_NOW,
    Pace,
    deduplicate_stream,
    for_each_batch,
    upsert_aggregates,
    read_table_stream,
)


def stream_revenue_by_country(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain invoice count and revenue per billing country. As in the batch report, duplicates are included."""
    invoices_df = read_table_stream(spark, source, "invoices", pace)
    country_totals_df = invoices_df.groupBy(null_if_empty("billing_country")).agg(
        F.count("*").alias("invoice_count"),
        F.sum("total").cast("double").alias("total_revenue"),
    )
    return upsert_aggregates(
        country_totals_df, ["billing_country"], output_folder(spark, output), pace
    )


def stream_daily_revenue(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain daily sales metrics from deduplicated invoices, updating past days when invoices arrive late."""
    invoices_df = read_table_stream(spark, source, "invoices", pace).where(
        F.col("invoice_date").isNotNull()
    )
    invoices_df = invoices_df.select(
        "invoice_id", truncate_to_day("invoice_date").alias("sale_date"), "total"
    )
    daily_totals_df = (
        deduplicate_stream(invoices_df, "invoice_id")
        .groupBy("sale_date")
        .agg(
            F.count("*").alias("invoice_count"),
            F.count_if(F.col("total") < 0).alias("refund_count"),
            sum_or_zero("total").cast("double").alias("total_revenue"),
            F.max("total").cast("double").alias("largest_total"),
        )
    )
    return upsert_aggregates(
        daily_totals_df, ["sale_date"], output_folder(spark, output), pace
    )


def stream_customer_segments(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    bands: SpendBands = DEFAULT_SPEND_BANDS,
) -> DataFrame:
    """Maintain each customer's spend and segment. Duplicates are included, and a refund may lower the segment."""
    invoices_df = read_table_stream(spark, source, "invoices", pace).where(
        F.col("customer_id").isNotNull()
    )
    segments_df = invoices_df.groupBy("customer_id").agg(
        F.sum("total").cast("double").alias("total_revenue"),
        F.count("*").alias("purchase_count"),
        bands.segment(F.sum("total")).alias("segment"),
        F.max("invoice_date").alias("last_purchase_at"),
    )
    return upsert_aggregates(
        segments_df, ["customer_id"], output_folder(spark, output), pace
    )


def stream_top_tracks_per_genre(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    k: int = 10,
) -> DataFrame:
    """Maintain the top ``k`` tracks by revenue for each genre. Duplicates are included.

    Normally only the current top tracks and those updated by the micro-batch are ranked. If refunds reduce a top
    track's revenue, any track in its genre may replace it, so all track totals are also stored, bucketed by genre.
    The catalogue and ``k`` must not change.
    """
    store = Store(spark, source)
    output = output_folder(spark, output)
    lines_df = read_table_stream(spark, source, "invoice_lines", pace).dropna(
        subset=["track_id", "unit_price", "quantity"]
    )
    revenue_df = revenue_per_track(lines_df).select("track_id", "total_revenue")
    tracks_df = (
        store["tracks"]
        .select("track_id", "genre_id", "track_name")
        .dropna(subset="genre_id")
    )
    schema = StructType([*tracks_df.schema, revenue_df.schema["total_revenue"]])
    totals_table = VersionedTable(
        spark, f"{output}/track_totals", schema, ["genre_id", "track_id"]
    )

    def get_top_tracks(candidates_df: DataFrame) -> DataFrame:
        ranked_df = top_k_per_group(
            candidates_df,
            ["genre_id"],
            "total_revenue",
            k,
            ties=["track_id"],
            rank="genre_rank",
        )
        enriched_df = ranked_df.join(store["genres"], "genre_id")
        return enriched_df.select(
            "genre_id",
            "genre_rank",
            "genre_name",
            "track_id",
            "track_name",
            "total_revenue",
        )

    top_tracks_table = VersionedTable(
        spark,
        f"{output}/table",
        get_top_tracks(totals_table.read()).schema,
        ["genre_id", "genre_rank"],
    )

    def update_rankings(batch_df: DataFrame, batch_id: int) -> None:
        min_id, max_id = batch_df.agg(F.min("track_id"), F.max("track_id")).first()
        updated_df = materialize(
            batch_df.join(
                tracks_df.where(F.col("track_id").between(min_id, max_id)), "track_id"
            )
        )
        totals_table.upsert(updated_df, batch_id)
        previous_top_df = top_tracks_table.read(before=batch_id).select(schema.names)
        previous_revenue_df = previous_top_df.select(
            "track_id", F.col("total_revenue").alias("earlier")
        )
        genres_to_recompute_df = (
            updated_df.join(previous_revenue_df, "track_id")
            .where("total_revenue < earlier")
            .select("genre_id")
        )
        recompute_candidates_df = totals_table.read(near=genres_to_recompute_df).join(
            genres_to_recompute_df, "genre_id", "left_semi"
        )
        incremental_candidates_df = union_by_name(
            [updated_df, previous_top_df.join(updated_df, "track_id", "left_anti")]
        ).join(genres_to_recompute_df, "genre_id", "left_anti")
        top_tracks_table.replace(
            get_top_tracks(
                union_by_name([incremental_candidates_df, recompute_candidates_df])
            ),
            batch_id,
        )
        release(updated_df)

    for_each_batch(revenue_df, update_rankings, output, pace)
    return top_tracks_table.read().withColumn(
        "total_revenue", reported("total_revenue")
    )
