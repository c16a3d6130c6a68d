"""Jobs that export data from the store's database."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetally.functions.money import sum_or_zero
from tunetally.functions.text import column, null_if_empty
from tunetally.operators.joins import lookup_join, union_by_name
from tunetally.reports.measures import with_artist
from tunetally.scratch import output_folder
from tunetally.session import run_concurrently
from tunetally.sources.connect import open_database
from tunetally.sources.csv_files import csv_path, write_csv
from tunetally.sources.database import Database
from tunetally.sources.store import MissingTable, Source, Store

INVOICES_WITH_CUSTOMERS = """
    SELECT i.invoice_id, i.customer_id, i.invoice_date, i.total, c.email, c.country, c.support_rep_id
    FROM (SELECT DISTINCT invoice_id, customer_id, invoice_date, total FROM invoices) i
    LEFT JOIN (SELECT DISTINCT customer_id, email, country, support_rep_id FROM store_customers) c
        ON c.customer_id = i.customer_id
"""


def export_table(database: Database, table: str, folder: str) -> DataFrame:
    """Export a full table to a CSV dataset of the same name and return the written data as string columns."""
    return write_csv(database.read_table(table), csv_path(folder, table))


def export_database_to_csv(
    spark: SparkSession,
    source: str | Database,
    output: str | None = None,
    tables: Sequence[str] | None = None,
) -> DataFrame:
    """Export all tables of a database (excluding views), or only the given ``tables``, to ``output/TABLE.csv``.

    Returns row, null and character counts per column, computed from the written files.
    """
    database = open_database(spark, source, tables)
    output = output_folder(spark, output)
    tables = database.table_names() if tables is None else tables
    if not tables:
        raise MissingTable("The database has no tables to export")
    return union_by_name(
        run_concurrently(
            spark,
            lambda table: _receipt(table, export_table(database, table, output)),
            tables,
        )
    )


def extract_database_query(
    spark: SparkSession, source: str | Database, query: str = INVOICES_WITH_CUSTOMERS
) -> DataFrame:
    """Run a query on the database and return the full result, preserving column names and types.

    The default query returns deduplicated invoices joined with customer details.
    """
    return open_database(spark, source).query(query.strip().removesuffix(";"))


def export_catalog_csv(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Export the denormalized track catalog to ``output/catalog.csv``, sorted by artist, album and track id."""
    store = Store(spark, source)
    tracks = with_artist(store, store["tracks"], "left")
    tracks = lookup_join(
        tracks, store["genres"], "genre_id", "left", skew_of=store["tracks"]
    )
    tracks = lookup_join(
        tracks, store["media_types"], "media_type_id", "left", skew_of=store["tracks"]
    )
    name_columns = ["album_title", "artist_name", "genre_name", "media_type_name"]
    catalog = tracks.select(
        "track_id",
        "track_name",
        "composer",
        *map(null_if_empty, name_columns),
        "unit_price"
    )
    path = csv_path(output_folder(spark, output), "catalog")
    written_df = write_csv(
        catalog.orderBy("artist_name", "album_title", "track_id"), path
    )
    return written_df.select(
        [F.col(field.name).cast(field.dataType) for field in catalog.schema]
    )


def _receipt(table: str, written_df: DataFrame) -> DataFrame:
    column_stats = [
        F.struct(
            F.lit(table.lower()).alias("table_name"),
            F.lit(name.lower()).alias("column_name"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(column(name))).alias("null_count"),
            sum_or_zero(F.length(column(name))).alias("char_count"),
        )
        for name in written_df.columns
    ]
    return written_df.agg(F.array(column_stats).alias("lines")).select(
        F.inline("lines")
    )
