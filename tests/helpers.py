"""Helpers for building small test stores and comparing results."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import wraps
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tunetally.schema import SCHEMAS, STORE_TABLES
from tunetally.sources.connect import open_database

# Disable broadcast joins and partition coalescing so small inputs use the same execution paths as large ones.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def to_arrow_table(table_name: str, rows: Sequence[Mapping]) -> pa.Table:
    """Cast rows to a table's schema. Decimals and timestamps may be given as strings; missing columns are null."""
    schema = to_arrow_schema(SCHEMAS[table_name])
    assert all(set(row) <= set(schema.names) for row in rows)
    arrays = [
        pa.array([row.get(field.name) for row in rows]).cast(field.type)
        for field in schema
    ]
    return pa.table(arrays, schema=schema)


def write_store(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Write all store tables as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            to_arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def to_records(column_names: str, *rows: tuple) -> list[dict]:
    """Convert tuples to dictionaries keyed by the space-separated ``column_names``."""
    return [dict(zip(column_names.split(), row, strict=True)) for row in rows]


def with_store_database(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Wrap a database-level job to accept a directory, opened as a database containing only the store tables."""

    @wraps(job)
    def wrapper(spark: SparkSession, folder: str, *options) -> DataFrame:
        return job(spark, open_database(spark, folder, STORE_TABLES), *options)

    return wrapper


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in ``folder``."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def run_sql(sql: str, folder: str) -> list[tuple]:
    """Run a query in DuckDB and return its rows."""
    return connect(folder).execute(sql).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as tuples, preserving row order."""
    return [tuple(row) for row in df.collect()]


def assert_same_rows(
    actual: Sequence[tuple], expected: Sequence[tuple], ordered: bool = False
) -> None:
    """Assert that the rows match, including duplicate counts. Floats are compared with a small relative tolerance."""
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for index, (got, wanted) in enumerate(zip(actual, expected)):
        assert len(got) == len(wanted) and all(
            map(_same_value, got, wanted)
        ), f"row {index}: {got} != {wanted}"
    assert len(actual) == len(expected)


def assert_matches_sql(
    df: DataFrame, sql: str, folder: str, ordered: bool = False
) -> None:
    """Assert that a DataFrame has the same column names, types and rows as a DuckDB query."""
    expected = connect(folder).sql(sql)
    types = [
        _SPARK_TYPES.get(str(data_type), str(data_type).lower())
        for data_type in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, types))
    assert_same_rows(collect_rows(df), expected.fetchall(), ordered)


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session config, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _sort_key(row: tuple) -> list:
    floats_last = sorted(row, key=lambda value: isinstance(value, float))
    return [
        (str(type(value)), float(f"{value:.9e}") if isinstance(value, float) else value)
        for value in floats_last
    ]


def _same_value(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12)
    return got == wanted
