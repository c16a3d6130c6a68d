"""Denormalized sales fact table that saves analysts from repeating the store's joins."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetally.functions.dates import truncate_to_day
from tunetally.functions.money import line_revenue
from tunetally.operators.joins import lookup_join
from tunetally.reports.measures import with_artist
from tunetally.scratch import output_folder
from tunetally.sources.parquet_files import parquet_path, write_parquet
from tunetally.sources.store import Source, Store

TABLE = "sales_fact"


def build_sales_fact(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write one row per invoice line with its invoice, customer, track, artist and genre, partitioned by year.

    Lines with a null or unmatched foreign key are kept, with nulls in the joined columns.
    """
    store = Store(spark, source)
    # Join the smaller dimension tables first, so the invoice lines go through two joins instead of six.
    customers = store.once("store_customers").select(
        "customer_id", F.col("country").alias("customer_country")
    )
    invoices = lookup_join(
        store.once("invoices"),
        customers,
        "customer_id",
        "left",
        skew_of=store["invoices"],
    )
    tracks = with_artist(store, store["tracks"].drop("unit_price"), "left")
    tracks = lookup_join(
        tracks, store["genres"], "genre_id", "left", skew_of=store["tracks"]
    )

    lines = store.once("invoice_lines")
    for join_key, dimension in (("invoice_id", invoices), ("track_id", tracks)):
        lines = lookup_join(
            lines,
            dimension,
            join_key,
            "left",
            skew_of=store.hot_keys("invoice_lines", join_key),
        )
    facts = lines.select(
        "invoice_line_id",
        "invoice_id",
        truncate_to_day("invoice_date").alias("sale_date"),
        "customer_id",
        "customer_country",
        "billing_country",
        "track_id",
        "track_name",
        "artist_name",
        "genre_name",
        "quantity",
        line_revenue().cast("double").alias("revenue"),
        F.year("invoice_date").alias("sale_year"),
    )
    path = parquet_path(output_folder(spark, output), TABLE)
    return write_parquet(facts, path, partition_by=["sale_year"]).drop("sale_year")


def read_sales_year(spark: SparkSession, output: str, year: int) -> DataFrame:
    """Read one year of the sales fact table. Partition pruning skips the files of other years."""
    return (
        spark.read.parquet(parquet_path(output, TABLE))
        .where(F.col("sale_year") == year)
        .drop("sale_year")
    )
