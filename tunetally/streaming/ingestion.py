"""Streaming ingestion of raw records, invoice lines and invoices into cleaned tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tunetally import files
from tunetally.functions.money import line_revenue
from tunetally.operators.joins import lookup_join, union_by_name
from tunetally.operators.skew import HotKeys
from tunetally.scratch import materialize, output_folder, release
from tunetally.sources.invoice_records import (
    INVOICE_COLUMNS,
    latest_records,
    parse_records,
    rejected_records,
    valid_records,
)
from tunetally.sources.versioned_table import VersionedTable
from tunetally.streaming.runtime import (
    AVAILABLE_NOW,
    Pace,
    deduplicate_stream,
    for_each_batch,
    read_table_stream,
    run_stream,
)


def stream_ingest_invoice_csv(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert the latest valid version of each invoice and append invalid records to ``output/quarantine``.

    A late-arriving older record never overwrites a newer one, and malformed records never fail the stream.
    """
    output = output_folder(spark, output)
    parsed_df = parse_records(
        read_table_stream(spark, source, "invoice_csv_records", pace)
    )
    latest_df = latest_records(valid_records(parsed_df))
    rejected_df = rejected_records(parsed_df)
    table = VersionedTable(spark, f"{output}/table", latest_df.schema, ["invoice_id"])

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        _write_batch(
            batch_df.where(F.col("reason").isNotNull()).select(rejected_df.columns),
            f"{output}/quarantine",
            batch_id,
        )
        table.upsert(batch_df.where(F.col("reason").isNull()), batch_id)

    for_each_batch(union_by_name([latest_df, rejected_df]), route_batch, output, pace)
    return table.read().select(*INVOICE_COLUMNS, "record_id")


def stream_dedup_invoice_lines(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append each invoice line to ``output/table`` exactly once, regardless of how late its duplicates arrive."""
    output = output_folder(spark, output)
    lines_df = deduplicate_stream(
        read_table_stream(spark, source, "invoice_lines", pace), "invoice_line_id"
    )
    lines_df = lines_df.withColumn("revenue", line_revenue().cast("double"))
    writer = lines_df.writeStream.format("parquet").option("path", f"{output}/table")
    run_stream(spark, writer, f"{output}/checkpoint", pace)
    return _read_batches(spark, f"{output}/table", lines_df.schema)


def stream_match_invoice_lines(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Join each line to its invoice and append it to ``output/table`` once both arrive, ignoring duplicates.

    A stream-stream join without a watermark would keep every line in state indefinitely and send all lines of an
    invoice to one task. Here the join state holds one row per invoice, and only unmatched lines are buffered.
    """
    output = output_folder(spark, output)
    invoice_cols = ["customer_id", "invoice_date", "billing_country"]
    invoices_df = read_table_stream(spark, source, "invoices", pace).select(
        "invoice_id", F.struct(*invoice_cols).alias("invoice")
    )
    lines_df = read_table_stream(spark, source, "invoice_lines", pace).where(
        F.col("invoice_id").isNotNull()
    )
    lines_df = lines_df.select(
        "invoice_line_id",
        "invoice_id",
        "track_id",
        line_revenue().cast("double").alias("revenue"),
    )
    pending_table = VersionedTable(
        spark, f"{output}/waiting", lines_df.schema, ["invoice_line_id"]
    )

    # In update mode, each micro-batch emits every known invoice that just arrived or is referenced by an incoming line.
    # A referenced id whose invoice has not arrived is emitted with a null invoice.
    grouped_by_invoice = union_by_name(
        [invoices_df, lines_df.select("invoice_id")]
    ).groupBy("invoice_id")
    invoice_state_df = grouped_by_invoice.agg(
        F.first("invoice", ignorenulls=True).alias("invoice")
    )
    events_df = union_by_name(
        [
            invoice_state_df,
            deduplicate_stream(lines_df, "invoice_line_id").where(
                F.col("invoice_line_id").isNotNull()
            ),
        ]
    )

    def select_output_columns(df: DataFrame) -> DataFrame:
        return df.select(
            "invoice_line_id", "invoice_id", "invoice.*", "track_id", "revenue"
        )

    def join_batch(batch_df: DataFrame, batch_id: int) -> None:
        invoice_lookup_df = batch_df.where(F.col("invoice").isNotNull()).select(
            invoice_state_df.columns
        )
        new_lines_df = batch_df.where(F.col("invoice_line_id").isNotNull()).select(
            lines_df.columns
        )
        hot_keys = HotKeys(new_lines_df, "invoice_id")
        matched_pending_df = lookup_join(
            pending_table.read(before=batch_id), invoice_lookup_df, "invoice_id"
        )
        _write_batch(
            select_output_columns(
                union_by_name(
                    [
                        lookup_join(
                            new_lines_df,
                            invoice_lookup_df,
                            "invoice_id",
                            skew_of=hot_keys,
                        ),
                        matched_pending_df,
                    ]
                )
            ),
            f"{output}/table",
            batch_id,
        )
        # Materialize the ids so Spark knows their size. If they can be broadcast, the lines avoid a second shuffle.
        missing_ids_df = materialize(
            batch_df.where("invoice IS NULL AND invoice_line_id IS NULL").select(
                "invoice_id"
            )
        )
        try:
            pending_table.upsert(
                lookup_join(
                    new_lines_df,
                    missing_ids_df,
                    "invoice_id",
                    "left_semi",
                    skew_of=hot_keys,
                ),
                batch_id,
                deleted=matched_pending_df,
            )
        finally:
            release(missing_ids_df)

    for_each_batch(events_df, join_batch, output, pace)
    return _read_batches(
        spark, f"{output}/table", select_output_columns(events_df).schema
    )


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write each micro-batch to its own partition in overwrite mode, so replays are idempotent."""
    df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def _read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    files.make_folder(spark, path)
    return spark.read.schema(schema).parquet(path).select(schema.fieldNames())
