"""CSV schema inference based on a full scan of the data.

Spark's built-in inference reads ``0171`` as the number 171 and money as floating point. Here a type is inferred only
if every value strictly matches that type's format, so the cast is lossless.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

from tunetally.functions.casts import strict_time
from tunetally.functions.text import column, matches
from tunetally.schema import ID, TEXT, TIME
from tunetally.sources.csv_files import read_csv

# One bit per type, in order of precedence. A value sets the bit of every type it is compatible with.
_TYPE_BITS = {"integer": 1, "decimal": 2, "timestamp": 4}
_INTEGER_PATTERN = "-?(0|[1-9][0-9]*)"
_MAX_DECIMAL_PRECISION = 38


def infer_types(df: DataFrame) -> DataFrame:
    """Return ``column_name``, ``column_no``, ``inferred_type`` and ``has_nulls`` per string column, in one scan."""
    profile = _describe(
        df, lambda text: [(F.count(text) < F.count("*")).alias("has_nulls")]
    )
    return profile.select(
        "column_name",
        (F.col("pos") + 1).alias("column_no"),
        "inferred_type",
        "has_nulls",
    )


def read_csv_inferred(
    spark: SparkSession, path: str, line_breaks: bool = True
) -> DataFrame:
    """Read a CSV dataset with a header and infer its types. Numbers too long for a decimal remain strings."""
    df = read_csv(spark, path, line_breaks)
    types = {
        stats.column_name: _spark_type(stats)
        for stats in _describe(df, _max_digit_counts).collect()
    }
    return df.select([column(name).cast(types[name]) for name in df.columns])


def _describe(df: DataFrame, extra_aggs: Callable[[Column], list[Column]]) -> DataFrame:
    """Return one row per column with its ``pos``, ``inferred_type`` and the aggregates from ``extra_aggs``."""
    if not df.columns:
        return _describe(df.withColumn("none", F.lit("")), extra_aggs).limit(0)
    agg_exprs = [
        F.struct(
            F.lit(name).alias("column_name"),
            _common_type_mask(column(name)).alias("bits"),
            *extra_aggs(column(name))
        )
        for name in df.columns
    ]
    profile = (
        df.agg(F.array(agg_exprs).alias("findings"))
        .select(F.posexplode("findings"))
        .select("pos", "col.*")
    )
    candidate_types = [
        F.when(F.col("bits").bitwiseAND(bit) != 0, name)
        for name, bit in _TYPE_BITS.items()
    ]
    inferred_type = F.coalesce(
        F.when(F.col("bits").isNull(), "empty"), *candidate_types, F.lit("text")
    )
    return profile.withColumn("inferred_type", inferred_type)


def _common_type_mask(text: Column) -> Column:
    return F.bit_and(
        F.when(text.isNull(), None)
        .when(
            matches(text, _INTEGER_PATTERN),
            _TYPE_BITS["integer"] | _TYPE_BITS["decimal"],
        )
        .when(matches(text, _INTEGER_PATTERN + "[.][0-9]+"), _TYPE_BITS["decimal"])
        .when(strict_time(text).isNotNull(), _TYPE_BITS["timestamp"])
        .otherwise(0)
    )


def _max_digit_counts(text: Column) -> list[Column]:
    integer_part_length = F.length(F.substring_index(text, ".", 1))
    may_overflow = (F.length(text) > 18) & matches(text, _INTEGER_PATTERN)
    return [
        F.max(integer_part_length - text.startswith("-").cast("int")).alias(
            "whole_digits"
        ),
        F.greatest(F.max(F.length(text) - integer_part_length - 1), F.lit(0)).alias(
            "scale"
        ),
        F.bool_or(may_overflow & text.try_cast(ID).isNull()).alias("overflows_long"),
    ]


def _spark_type(stats: Row) -> DataType:
    if stats.inferred_type == "integer" and not stats.overflows_long:
        return ID
    if (
        stats.inferred_type in ("integer", "decimal")
        and stats.whole_digits + stats.scale <= _MAX_DECIMAL_PRECISION
    ):
        return DecimalType(max(stats.whole_digits + stats.scale, 18), stats.scale)
    return TIME if stats.inferred_type == "timestamp" else TEXT
