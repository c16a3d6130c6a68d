"""Read the store's tables from any supported source, using their declared column names and types."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tunetally import files
from tunetally.functions.casts import lenient_cast
from tunetally.functions.text import column, to_snake_case
from tunetally.operators.skew import HotKeys, KeySample
from tunetally.schema import (
    FOREIGN_KEYS,
    PASCAL_CASE_COLUMNS,
    PASCAL_CASE_TABLES,
    SCHEMAS,
    TEXT,
    key_columns,
)
from tunetally.sources.connect import is_database_address, open_database
from tunetally.sources.csv_files import csv_path, read_csv
from tunetally.sources.database import Database
from tunetally.sources.parquet_files import parquet_path

Source = str | Database | Mapping[str, DataFrame]

# Marker file indicating that a Parquet dataset is already deduplicated by key.
DISTINCT_MARKER = "_DISTINCT"


class MissingTable(LookupError):
    """Raised when a required table is missing from the source."""


class Store:
    """Provides access to the tables of a single source, which can be:

    * a folder of ``TABLE.parquet`` datasets, read with exactly the declared columns;
    * a folder of ``TABLE.csv`` datasets with headers, or a :class:`Database` or its address, passed through
      :func:`conform_to_schema`;
    * a mapping from table names to DataFrames, used unchanged.
    """

    def __init__(self, spark: SparkSession, source: Source):
        if isinstance(source, str) and is_database_address(source):
            source = open_database(spark, source)
        self.spark = spark
        self.source = source
        self.folder = source if isinstance(source, str) else None
        self._opened: dict[str, DataFrame] = {}
        self._samples: dict[str, KeySample] = {}

    def __getitem__(self, table: str) -> DataFrame:
        """Return a table as stored, including duplicate rows."""
        if table not in self._opened:
            df = self._open(table) if table in SCHEMAS else None
            if df is None:
                raise MissingTable(f"No table {table} in {self.folder or 'the source'}")
            self._opened[table] = df
        return self._opened[table]

    def once(self, table: str, where: str | None = None) -> DataFrame:
        """Return a table deduplicated by key, after applying the optional SQL predicate ``where``.

        Partial aggregation reduces duplicates before the shuffle, and unused columns are pruned. Tables marked as
        distinct skip the shuffle entirely.
        """
        df = self[table] if where is None else self[table].where(where)
        return (
            df
            if self._is_marked_distinct(table)
            else df.dropDuplicates(key_columns(table))
        )

    def hot_keys(self, table: str, key: str) -> HotKeys:
        """Return the hot keys of a foreign key column. A single scan samples all of the table's foreign keys."""
        if table not in self._samples:
            fk_cols = [
                fk.column
                for fk in FOREIGN_KEYS
                if fk.table == table and fk.column in self[table].columns
            ]
            self._samples[table] = KeySample(self[table], fk_cols)
        return HotKeys(self._samples[table], key)

    def _is_marked_distinct(self, table: str) -> bool:
        if self.folder is None:
            return False
        path = parquet_path(self.folder, table)
        return files.is_folder(self.spark, path) and files.exists(
            self.spark, f"{path}/{DISTINCT_MARKER}"
        )

    def _open(self, table: str) -> DataFrame | None:
        if isinstance(self.source, Mapping):
            return self.source.get(table)
        candidate_names = (table, PASCAL_CASE_TABLES.get(table, table))
        if isinstance(self.source, Database):
            for name in self.source.table_names():
                if name.lower() in map(str.lower, candidate_names):
                    return conform_to_schema(self.source.read_table(name), table)
            return None
        if files.exists(self.spark, parquet_path(self.folder, table)):
            return self.spark.read.schema(SCHEMAS[table]).parquet(
                parquet_path(self.folder, table)
            )
        has_string_cols = any(field.dataType == TEXT for field in SCHEMAS[table])
        for path in (csv_path(self.folder, name) for name in candidate_names):
            if files.exists(self.spark, path):
                return conform_to_schema(
                    read_csv(self.spark, path, line_breaks=has_string_cols), table
                )
        return None


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Rename and cast exported columns, whose names may be PascalCase, to match the table's declared schema.

    Values that cannot be cast become null, and extra columns are preserved.
    """
    declared_types = {field.name: field.dataType for field in SCHEMAS[table]}
    conformed_cols = []
    for field in df.schema:
        name = PASCAL_CASE_COLUMNS.get((table, field.name)) or to_snake_case(field.name)
        data_type = declared_types.get(name, field.dataType)
        value = column(field.name)
        conformed_cols.append(
            (
                value if data_type == field.dataType else lenient_cast(value, data_type)
            ).alias(name)
        )
    return df.select(conformed_cols)
