"""Helpers to read a corpus, materialize intermediate results and pass input columns through an operator."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetally import files
from tunetally.scratch import materialize
from tunetally.session import default_settings
from tunetally.sources.parquet_files import parquet_path

ROW = "row"

_SMALL_FILE_BYTES = 128 * 2**20
_SMALL_FILE_BYTES_PER_TASK = 2**20
_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read the Parquet dataset for ``table`` from ``folder``."""
    return spark.read.parquet(parquet_path(folder, table))


def read_texts(spark: SparkSession, folder: str, table: str = "documents") -> DataFrame:
    """Read a table whose rows are expensive to process, repartitioning a single small file for parallelism."""
    df = read_table(spark, folder, table)
    size_bytes = files.file_size(spark, parquet_path(folder, table))
    num_partitions = min(
        size_bytes // _SMALL_FILE_BYTES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and size_bytes <= _SMALL_FILE_BYTES
        else df
    )


def stored(df: DataFrame) -> DataFrame:
    """Materialize a step's result in the shared folder and let Spark clean up the upstream shuffle files.

    Peak disk usage for a chain of these steps is that of the largest step rather than their sum. When a step joins
    materialized tables, Spark splits skewed partitions across tasks, even if that requires an extra shuffle.
    """
    with default_settings(df.sparkSession, _STEP_SETTINGS):
        return materialize(df)


def nest_columns(df: DataFrame, **working_columns: Column) -> DataFrame:
    """Nest the input columns in the ``row`` struct to avoid name collisions, and add ``working_columns``."""
    return df.select(
        F.struct("*").alias(ROW),
        *[value.alias(name) for name, value in working_columns.items()]
    )


def unnest_columns(df: DataFrame, **results: Column) -> DataFrame:
    """Restore the columns nested by :func:`nest_columns`, replacing or appending columns from ``results``."""
    input_columns = [
        results.pop(name.lower(), F.col(ROW)[name]).alias(name)
        for name in df.schema[ROW].dataType.names
    ]
    return df.select(
        *input_columns, *[value.alias(name) for name, value in results.items()]
    )
