"""Jobs that publish reports as CSV, Parquet and tables in a results database."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetally.functions.money import sum_or_zero
from tunetally.operators.joins import union_by_name
from tunetally.reports.countries import (
    country_summary,
    revenue_by_country,
    top_countries,
)
from tunetally.reports.playlists import unordered_playlist_report
from tunetally.scratch import output_folder
from tunetally.sources.connect import open_database
from tunetally.sources.csv_files import csv_path, write_csv
from tunetally.sources.database import Database
from tunetally.sources.parquet_files import parquet_path, write_parquet
from tunetally.sources.store import MissingTable, Source, Store

# Maps each table in the results database to its revenue column.
RESULT_TABLES = {"top10_countries": "total_revenue", "playlist_report": "track_revenue"}


def publish(
    report: DataFrame, name: str, output: str, order_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Write a report to ``output/NAME.parquet`` and ``output/NAME.csv`` and return the Parquet copy.

    The report is computed once and the CSV is derived from the Parquet copy, so the two stay consistent. In the CSV,
    doubles are cast to two-place decimals because Spark would use scientific notation for ten million and above.
    The CSV is sorted only if ``order_by`` is given.
    """
    df = write_parquet(report, parquet_path(output, name))
    money_columns = {
        column: _cast_to_money(column)
        for column, data_type in df.dtypes
        if data_type == "double"
    }
    write_csv(
        (df.orderBy(*order_by) if order_by else df).withColumns(money_columns),
        csv_path(output, name),
    )
    return df


def publish_top_countries(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the top ten countries by customer count to ``output/top_countries.parquet``."""
    path = parquet_path(output_folder(spark, output), "top_countries")
    return write_parquet(top_countries(spark, source), path).orderBy(
        F.desc("customer_count"), "country"
    )


def publish_revenue_by_country(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write revenue per billing country as CSV and Parquet."""
    order_by = [F.desc("total_revenue"), "billing_country"]
    output = output_folder(spark, output)
    return publish(
        revenue_by_country(spark, source), "revenue_by_country", output, order_by
    ).orderBy(order_by)


def publish_playlist_report(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    results: str | Database | None = None,
) -> DataFrame:
    """Write the playlist report to CSV, Parquet and the ``results`` database, then query the Parquet copy.

    The Parquet copy stays registered as the temp view ``published_playlist_report``. The database defaults to the
    folder ``output/results``.
    """
    output = output_folder(spark, output)
    published_df = publish(
        unordered_playlist_report(Store(spark, source)), "playlist_report", output
    )
    results_database(spark, output, results).replace_table(
        "playlist_report", published_df
    )
    published_df.createOrReplaceTempView("published_playlist_report")
    return spark.sql(
        "SELECT * EXCEPT (playlist_id) FROM published_playlist_report ORDER BY playlist_name, track_name, playlist_id"
    )


def store_results(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    results: str | Database | None = None,
    published: str | None = None,
) -> DataFrame:
    """Overwrite the country summary and the playlist report in the ``results`` database and verify the load.

    The playlist report is read from the Parquet path ``published``, or published first if no path is given.
    Returns each table's row count and total revenue, read back from the database.
    """
    output = output_folder(spark, output)
    if published is None:
        published = parquet_path(output, "playlist_report")
        write_parquet(unordered_playlist_report(Store(spark, source)), published)
    database = results_database(spark, output, results)
    database.replace_table("top10_countries", country_summary(spark, source))
    database.replace_table("playlist_report", spark.read.parquet(published))

    tables = {name.lower(): name for name in database.table_names()}
    if missing := RESULT_TABLES.keys() - tables.keys():
        raise MissingTable(
            f"The results database does not list {', '.join(sorted(missing))} after loading"
        )
    totals = (
        control_totals(database.read_table(tables[name]), name, measure)
        for name, measure in RESULT_TABLES.items()
    )
    return union_by_name(totals).toDF("table_name", "row_count", "revenue_sum")


def results_database(
    spark: SparkSession, output: str, results: str | Database | None
) -> Database:
    """Open the ``results`` database, defaulting to a catalog database in ``output/results``."""
    return open_database(spark, results or f"{output}/results")


def control_totals(df: DataFrame, name: str, measure: str) -> DataFrame:
    """Return one row for reconciling a stored report: its ``name``, ``row_count`` and exact ``measure_sum``."""
    total = sum_or_zero(_cast_to_money(measure)).cast("double")
    return df.agg(
        F.lit(name).alias("name"),
        F.count("*").alias("row_count"),
        total.alias("measure_sum"),
    )


def _cast_to_money(name: str) -> Column:
    return F.col(name).cast("decimal(38,2)")
