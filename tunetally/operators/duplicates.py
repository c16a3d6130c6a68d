"""Deduplication helpers that let expensive matching run once per group of identical rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunetally.functions.text import column
from tunetally.operators.joins import lookup_join, tiled_join
from tunetally.scratch import materialize

# Wide enough to keep collisions rare across billions of rows, but cheaper to shuffle than a full hash.
_DIGEST_BITS = 40
# Number of 64-bit words in the bitmap of duplicate digests. Must be a power of two.
_BITMAP_WORDS = 2**20


def count_duplicates(df: DataFrame, output_col: str) -> DataFrame:
    """Return each distinct row with its occurrence count, without shuffling rows known to be unique.

    Short digests are counted first, and duplicate digests are recorded in a bitmap. Only rows that match the bitmap
    are grouped, by all columns, so false positives cost time but never change the result. ``df`` should be
    materialized: it is scanned three times, or twice if there are no duplicate digests.
    """
    cols = list(map(column, df.columns))
    hashed = df.withColumn(
        "_digest", F.shiftrightunsigned(F.xxhash64(*cols), 64 - _DIGEST_BITS)
    )
    # Use a bit mask: Spark treats modulo as nullable and would rehash every row to null-check the join key.
    word_index = F.shiftright("_digest", 6).bitwiseAND(_BITMAP_WORDS - 1)
    bit_mask = F.expr("shiftleft(1L, int(_digest % 64))")
    duplicate_digests = hashed.groupBy("_digest").count().where(F.col("count") > 1)
    # Safe to broadcast: at most one row per word, regardless of input size.
    bitmap = F.broadcast(
        duplicate_digests.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bit_mask).alias("_marks")
        )
    )
    indexed = hashed.withColumn("_word", word_index)
    is_candidate = F.coalesce("_marks", F.lit(0)).bitwiseAND(bit_mask) != 0
    unique_rows = (
        indexed.join(bitmap, "_word", "left")
        .where(~is_candidate)
        .select(*cols, F.lit(1).cast("long").alias(output_col))
    )
    # Use an inner join so that AQE skips this scan when the bitmap is empty.
    candidates = indexed.join(bitmap, "_word").where(is_candidate)
    return unique_rows.union(
        candidates.groupBy(cols).agg(F.count("*").alias(output_col))
    )


def set_fingerprint(item_col: str) -> Column:
    """Return an aggregate expression that computes an order-independent fingerprint of a set of distinct items.

    It combines the count with three XOR-aggregated 64-bit hashes, so it handles any set size without collecting items.
    """
    return F.concat_ws(
        ":",
        F.count("*"),
        *[F.hex(F.bit_xor(F.xxhash64(F.lit(seed), item_col))) for seed in range(3)]
    )


def with_representative(
    df: DataFrame, id_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the minimum ``id_col`` among rows that have the same non-null ``value_col``."""
    df = materialize(df)
    return lookup_join(
        df, df.groupBy(value_col).agg(F.min(id_col).alias(output_col)), value_col
    )


def expand_member_pairs(group_pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Expand group pairs (``left``, ``right``, ...) into member pairs with ``left`` < ``right``.

    ``members`` has a group column and a member column, in that order. A group paired with itself yields each pair once.
    """
    pairs = tiled_join(group_pairs, members.toDF("left", "_one"), "left")
    pairs = tiled_join(pairs, members.toDF("right", "_other"), "right")
    pairs = pairs.where(
        (F.col("left") != F.col("right")) | (F.col("_one") < F.col("_other"))
    )
    ordered_pairs = pairs.withColumns(
        {"left": F.least("_one", "_other"), "right": F.greatest("_one", "_other")}
    )
    return ordered_pairs.select(group_pairs.columns)
