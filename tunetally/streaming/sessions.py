"""Incremental sessionization of streaming invoices.

``session_window`` must either drop late rows or rewrite all sessions in every batch. This job uses the output table
as state instead: each micro-batch merges its invoices into the stored sessions of the same customers that are recent
enough to be affected.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunetally.functions.money import reported, sum_or_zero
from tunetally.operators.joins import union_by_name
from tunetally.reports.measures import IS_DATED_PURCHASE
from tunetally.schema import TIME
from tunetally.scratch import output_folder
from tunetally.sources.versioned_table import VersionedTable
from tunetally.streaming.runtime import (
    AVAILABLE_NOW,
    Pace,
    deduplicate_stream,
    for_each_batch,
    read_table_stream,
)


def stream_purchase_sessions(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    gap_minutes: int = 30,
) -> DataFrame:
    """Group each customer's invoices into sessions that end after more than ``gap_minutes`` of inactivity.

    A late invoice that bridges the gap between two sessions merges them. Duplicate invoices are counted once.
    """
    output = output_folder(spark, output)
    purchases_df = read_table_stream(spark, source, "invoices", pace).where(
        IS_DATED_PURCHASE
    )
    invoices_df = deduplicate_stream(
        purchases_df.select("invoice_id", "customer_id", "invoice_date", "total"),
        "invoice_id",
    )
    schema = _aggregate_partial_sessions(invoices_df, gap_minutes).schema
    table = VersionedTable(
        spark, f"{output}/table", schema, ["customer_id", "session_start"]
    )

    def upsert_sessions(batch_df: DataFrame, batch_id: int) -> None:
        cutoff = F.min("invoice_date") - F.make_dt_interval(mins=F.lit(gap_minutes))
        batch_cutoff = F.lit(batch_df.agg(cutoff.cast("string")).first()[0]).cast(TIME)
        recent_df = table.read(before=batch_id, near=batch_df).where(
            F.col("session_end") >= batch_cutoff
        )
        customer_cutoffs_df = batch_df.groupBy("customer_id").agg(cutoff.alias("reach"))
        stored_df = (
            recent_df.join(customer_cutoffs_df, "customer_id")
            .where("session_end >= reach")
            .drop("reach")
        )
        new_df = _aggregate_partial_sessions(batch_df, gap_minutes).withColumn(
            "is_new", F.lit(True)
        )
        partial_sessions_df = _with_merged_session_start(
            union_by_name([stored_df, new_df]), gap_minutes
        )
        merged_df = partial_sessions_df.groupBy(
            "customer_id", F.col("merged_start").alias("session_start")
        ).agg(
            F.max("session_end").alias("session_end"),
            F.sum("invoice_count").alias("invoice_count"),
            F.sum("total_revenue").alias("total_revenue"),
            F.bool_or("is_new").alias("has_changed"),
        )
        superseded_df = partial_sessions_df.where(
            F.col("is_new").isNull() & (F.col("session_start") != F.col("merged_start"))
        )
        table.upsert(merged_df.where("has_changed"), batch_id, deleted=superseded_df)

    for_each_batch(invoices_df, upsert_sessions, output, pace)
    return table.read().withColumn("total_revenue", reported("total_revenue"))


def _aggregate_partial_sessions(invoices_df: DataFrame, gap_minutes: int) -> DataFrame:
    """Pre-aggregate each customer's invoices into tumbling windows of ``gap_minutes``.

    Invoices in the same window always share a session. The number of rows to sort per customer is therefore
    bounded by the time range, regardless of invoice volume.
    """
    epoch_seconds = F.expr(
        "CAST(invoice_date - TIMESTAMP_NTZ '1970-01-01' AS DECIMAL(24, 6))"
    )
    grouped_invoices = invoices_df.groupBy(
        "customer_id", F.floor(epoch_seconds / (60 * gap_minutes)).alias("slot")
    )
    return grouped_invoices.agg(
        F.min("invoice_date").alias("session_start"),
        F.max("invoice_date").alias("session_end"),
        F.count("*").alias("invoice_count"),
        sum_or_zero("total").alias("total_revenue"),
    ).drop("slot")


def _with_merged_session_start(
    partial_sessions_df: DataFrame, gap_minutes: int
) -> DataFrame:
    """Add ``merged_start``, the start time of the merged session that each stored or new partial session belongs to."""
    customer_window = Window.partitionBy("customer_id").orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = max_previous_end.isNull() | (
        F.col("session_start") - max_previous_end
        > F.make_dt_interval(mins=F.lit(gap_minutes))
    )
    with_starts_df = partial_sessions_df.withColumn(
        "opened_at", F.when(is_session_start, F.col("session_start"))
    )
    return with_starts_df.withColumn(
        "merged_start", F.max("opened_at").over(customer_window)
    )
