"""Small synthetic corpora and related test helpers."""

import random
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "no\N{NO-BREAK SPACE}break and\x1cseparator\x85signs\N{LINE SEPARATOR}are not spaces",
    "Ünïcödé İ ß 漢字 😀😀 e\N{COMBINING ACUTE ACCENT}\x00nul",
    "line\r\nline\r\n\n\nline\n",
    "x" * 70_000,
    "again " * 5_000,
]


def create_df(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema string and row tuples."""
    struct = DataType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row, strict=True)) for row in rows],
        to_arrow_schema(struct),
    )
    return spark.createDataFrame(table, struct)


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return create_df(spark, "doc_id bigint, text string", list(enumerate(texts)))


def read_sample_rows(folder: str, table_name: str = "documents") -> list[dict]:
    """Read a sample corpus table as a list of dictionaries."""
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return [word.decode() for word in (text or "").encode().split()]


def random_words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    """Sample ``count`` words uniformly from a vocabulary of ``vocab_size`` words."""
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def collect_by_key(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect rows into a dictionary indexed by the ``key`` column, asserting that keys are unique."""
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}
