"""Small literal DataFrames, built in the JVM to avoid starting Python workers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def create_string_df(
    spark: SparkSession,
    rows: Sequence[Sequence[str]],
    col_names: Sequence[str],
    numbered: str,
) -> DataFrame:
    """Create a DataFrame with string columns ``col_names`` and a zero-based row index in the column ``numbered``."""
    exploded_df = spark.range(1, numPartitions=1).select(
        F.posexplode(F.lit([list(row) for row in rows]))
    )
    return exploded_df.select(
        F.col("pos").alias(numbered),
        *[F.col("col")[i].alias(name) for i, name in enumerate(col_names)]
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .select(
            [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
        )
        .limit(0)
    )
