"""Data preparation jobs for exported tables: type inference, cleaning and deduplication."""

from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tunetally import files
from tunetally.operators.cleaning import STORE_RULES, CleaningRules, clean_table
from tunetally.operators.joins import union_by_name
from tunetally.operators.tasks import small_tasks
from tunetally.schema import STORE_TABLES
from tunetally.scratch import output_folder
from tunetally.session import run_concurrently
from tunetally.sources.csv_files import (
    CSV_TASK_BYTES,
    csv_path,
    list_csv_tables,
    read_csv,
    write_csv,
)
from tunetally.sources.csv_types import infer_types
from tunetally.sources.parquet_files import parquet_path, write_parquet
from tunetally.sources.store import DISTINCT_MARKER, MissingTable, Source, Store


def clean_customers(
    spark: SparkSession, source: Source, rules: CleaningRules = STORE_RULES
) -> DataFrame:
    """Deduplicate customers, fill missing company, email and country, title-case names and sort by last name."""
    return clean_table(Store(spark, source)["store_customers"], rules)


def deduplicate_store(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Deduplicate every table by key, write it as typed Parquet and return the row count per table.

    The datasets are marked as distinct, so jobs that use ``output`` as their source skip the deduplication shuffle,
    which is the most expensive step of most jobs. Never append to a marked dataset.
    """
    store = Store(spark, source)
    output = output_folder(spark, output, apart_from=store.folder)

    def write_deduplicated(table: str) -> DataFrame:
        written_df = write_parquet(store.once(table), parquet_path(output, table))
        files.write_text(spark, f"{parquet_path(output, table)}/{DISTINCT_MARKER}", "")
        return written_df.agg(
            F.lit(table).alias("table_name"), F.count("*").alias("row_count")
        )

    return union_by_name(run_concurrently(spark, write_deduplicated, STORE_TABLES))


def clean_csv_table(
    spark: SparkSession,
    source: str,
    table: str,
    output: str,
    rules: CleaningRules = STORE_RULES,
    line_breaks: bool = True,
    compress: bool = False,
) -> DataFrame:
    """Clean ``source/TABLE.csv``, write it to ``output/TABLE.csv`` and return one row of cleaning metrics.

    If ``compress`` is set, the output part files are gzipped.
    """
    output = output_folder(spark, output, apart_from=source)
    raw_df = read_csv(spark, csv_path(source, table), line_breaks)
    observation = Observation()
    cleaned_df = (
        clean_table(raw_df, rules, observation, reread=True)
        if raw_df.columns
        else raw_df
    )
    with small_tasks(spark, raw_df, task_bytes=CSV_TASK_BYTES):
        write_csv(cleaned_df, csv_path(output, table), compress)
    metric_names = ["rows_read", "rows_written", "values_filled", "names_changed"]
    metrics = observation.get if raw_df.columns else dict.fromkeys(metric_names, 0)
    metric_columns = [
        F.lit(metrics[name]).cast("long").alias(name) for name in metric_names
    ]
    return spark.range(1, numPartitions=1).select(
        F.lit(table).alias("table_name"), *metric_columns
    )


def clean_csv_directory(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    rules: CleaningRules = STORE_RULES,
    line_breaks: bool = True,
) -> DataFrame:
    """Clean every CSV dataset in a folder, treating all columns as strings, and write each under the same name.

    Returns one row per table: rows read and written, nulls filled and names changed (all 0 for an empty file).
    If there are no multiline fields, disable ``line_breaks`` so that large files can be split across tasks.
    """
    output = output_folder(spark, output)
    clean = partial(
        clean_csv_table,
        spark,
        source,
        output=output,
        rules=rules,
        line_breaks=line_breaks,
    )
    return union_by_name(run_concurrently(spark, clean, _list_tables(spark, source)))


def infer_csv_types(
    spark: SparkSession, source: str, line_breaks: bool = True
) -> DataFrame:
    """Infer a type that fits all values of each column, for every CSV dataset in a folder.

    :func:`tunetally.sources.csv_types.read_csv_inferred` loads a dataset with these types.
    """

    def infer_table_types(table: str) -> DataFrame:
        raw_df = read_csv(spark, csv_path(source, table), line_breaks)
        return infer_types(raw_df).select(F.lit(table).alias("table_name"), "*")

    return union_by_name(
        run_concurrently(spark, infer_table_types, _list_tables(spark, source))
    )


def csv_inventory(
    spark: SparkSession, source: str, line_breaks: bool = True
) -> DataFrame:
    """List the CSV datasets in a folder with their column and row counts."""

    def get_table_stats(table: str) -> DataFrame:
        raw_df = read_csv(spark, csv_path(source, table), line_breaks)
        metadata_columns = F.lit(table).alias("table_name"), F.lit(
            len(raw_df.columns)
        ).alias("column_count")
        return raw_df.agg(*metadata_columns, F.count("*").alias("row_count"))

    return union_by_name(
        run_concurrently(spark, get_table_stats, _list_tables(spark, source))
    )


def _list_tables(spark: SparkSession, folder: str) -> list[str]:
    tables = list_csv_tables(spark, folder)
    if not tables:
        raise MissingTable(f"No CSV dataset in {folder}")
    return tables
