"""Jobs that inspect full tables or copy them to another format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetally.operators.joins import union_by_name
from tunetally.schema import key_columns
from tunetally.scratch import materialize, output_folder
from tunetally.sources.connect import open_database
from tunetally.sources.csv_files import csv_path, write_csv
from tunetally.sources.database import Database
from tunetally.sources.parquet_files import parquet_path, write_parquet
from tunetally.sources.store import MissingTable, Source, Store, conform_to_schema


def whole_table(
    spark: SparkSession, source: Source, table: str = "invoices"
) -> DataFrame:
    """Return a raw table with the column names and types of its declared schema."""
    return Store(spark, source)[table]


def preview_table(
    spark: SparkSession, source: Source, table: str = "invoices", rows: int = 5
) -> DataFrame:
    """Return the first rows of a table, ordered by key so that the result is deterministic."""
    return Store(spark, source)[table].orderBy(key_columns(table)).limit(rows)


def copy_to_csv(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    table: str = "tracks",
) -> DataFrame:
    """Overwrite ``output/TABLE.csv`` with a table and read it back."""
    store = Store(spark, source)
    path = csv_path(output_folder(spark, output, apart_from=store.folder), table)
    return conform_to_schema(write_csv(store[table], path), table)


def copy_to_parquet(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    table: str = "tracks",
) -> DataFrame:
    """Overwrite ``output/TABLE.parquet`` with a table and read it back."""
    store = Store(spark, source)
    return write_parquet(
        store[table],
        parquet_path(output_folder(spark, output, apart_from=store.folder), table),
    )


def copy_to_database(
    spark: SparkSession,
    source: Source,
    output: str | Database | None = None,
    table: str = "tracks",
) -> DataFrame:
    """Overwrite the table of the same name in the ``output`` database and read it back."""
    database = open_database(spark, output or output_folder(spark, None))
    # Materialize before overwriting, in case the source and target are the same database.
    database.replace_table(table, materialize(Store(spark, source)[table]))
    return database.read_table(table)


def database_inventory(spark: SparkSession, source: str | Database) -> DataFrame:
    """Return the column and row counts of each table in a database, excluding views."""
    database = open_database(spark, source)
    tables = {name: database.read_table(name) for name in database.table_names()}
    if not tables:
        raise MissingTable("The database has no tables")
    return union_by_name(
        df.agg(F.lit(name), F.lit(len(df.columns)), F.count("*")).toDF(
            "table_name", "column_count", "row_count"
        )
        for name, df in tables.items()
    )
