"""Helpers for locating and writing Parquet datasets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def parquet_path(folder: str, table: str) -> str:
    """Return the path of the Parquet dataset for ``table`` in ``folder``."""
    return f"{folder}/{table}.parquet"


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the entire dataset at ``path`` with ``df`` and return a DataFrame that reads it back."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
