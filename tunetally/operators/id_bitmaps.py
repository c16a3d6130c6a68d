"""ID sets encoded as bitmaps of 64-bit words. Sequential IDs compress by up to 64x before any shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def to_bitmap(df: DataFrame, id_col: str, output_col: str) -> DataFrame:
    """Return one row per ``word`` of 64 consecutive IDs, with a bit set in ``output_col`` for each ID present."""
    ids = df.select(F.col(id_col).alias("id")).dropna()
    bit_mask = F.expr("shiftleft(1L, int(id & 63))")
    return ids.groupBy(F.shiftright("id", 6).alias("word")).agg(
        F.bit_or(bit_mask).alias(output_col)
    )


def from_bitmap(bitmap: DataFrame, bits: Column, id_col: str) -> DataFrame:
    """Decode a bitmap into one row per set bit, with the ID in ``id_col``."""
    offsets = bitmap.where(bits != 0).withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.lit(63)))
    )
    return offsets.where(F.bit_get(bits, "offset") == 1).select(
        (F.shiftleft("word", 6) + F.col("offset")).alias(id_col)
    )


def run_starts(bits: Column) -> Column:
    """Return a mask with the lowest bit of each run of set bits in a word."""
    return bits.bitwiseAND(F.bitwise_not(F.shiftleft(bits, 1)))


def run_ends(bits: Column) -> Column:
    """Return a mask with the highest bit of each run of set bits in a word."""
    return bits.bitwiseAND(F.bitwise_not(F.shiftrightunsigned(bits, 1)))
