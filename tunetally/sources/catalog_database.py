"""A database backed by the Spark catalog. It needs no server, and reads and writes scale with the cluster."""

import hashlib
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from tunetally import files
from tunetally.functions.text import quote_identifier
from tunetally.scratch import scratch_path
from tunetally.session import run_concurrently
from tunetally.sources.database import Database
from tunetally.sources.parquet_files import parquet_path


class CatalogDatabase(Database):
    """The catalog database ``name``. New tables are written to ``folder`` if given, else to the default location."""

    def __init__(self, spark: SparkSession, name: str, folder: str | None = None):
        super().__init__(spark)
        self.name = name
        self.folder = folder

    @classmethod
    def over_folder(
        cls, spark: SparkSession, folder: str, include: Collection[str] | None = None
    ) -> "CatalogDatabase":
        """Create a database that registers a folder's ``TABLE.parquet`` datasets as tables, without copying data.

        The folder is the source of truth, so the database can be reopened later without a persistent metastore.
        """
        file_names = (
            files.list_names(spark, folder) if files.exists(spark, folder) else []
        )
        tables = [
            name.removesuffix(".parquet")
            for name in file_names
            if name.endswith(".parquet")
        ]
        tables = [table for table in tables if include is None or table in include]
        tables = [
            table
            for table in tables
            if not _is_partially_written(spark, parquet_path(folder, table))
        ]
        digest = hashlib.sha256(repr((folder, tables)).encode()).hexdigest()
        database = cls(spark, f"tunetally_{digest[:16]}", folder)
        # The tables are external and the database location is a scratch path, so dropping either keeps the data intact.
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database.name} LOCATION {{path}}",
            path=scratch_path(spark, "db"),
        )
        run_concurrently(spark, database._attach, tables)
        return database

    def table_names(self) -> list[str]:
        return sorted(self._listed("TABLES") - self._listed("VIEWS"))

    def read_table(self, name: str) -> DataFrame:
        return self.spark.table(self._qualified(name))

    def query(self, sql: str) -> DataFrame:
        # Aliasing the tables as CTEs avoids changing the current database and shadows same-named temporary views.
        referenced = [
            name
            for name in sorted(self._listed("TABLES"))
            if name.lower() in sql.lower()
        ]
        ctes = ", ".join(
            f"{quote_identifier(name)} AS (SELECT * FROM {self._qualified(name)})"
            for name in referenced
        )
        return self.spark.sql(
            f"WITH {ctes} SELECT * FROM (\n{sql}\n)" if referenced else sql
        )

    def replace_table(self, name: str, df: DataFrame) -> None:
        options = (
            {}
            if self.folder is None
            else {"path": self._path(name), "format": "parquet"}
        )
        df.write.saveAsTable(self._qualified(name), mode="overwrite", **options)

    def _listed(self, object_type: str) -> set[str]:
        """Return the non-temporary names listed by ``SHOW``. Spark's ``SHOW TABLES`` also includes views."""
        rows = self.spark.sql(f"SHOW {object_type} IN {self.name}").collect()
        return {name for _, name, is_temporary in rows if not is_temporary}

    def _attach(self, name: str) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self._qualified(name)}")
        self.spark.catalog.createTable(
            self._qualified(name), path=self._path(name), source="parquet"
        )

    def _path(self, name: str) -> str:
        return files.qualify_path(self.spark, parquet_path(self.folder, name))

    def _qualified(self, name: str) -> str:
        return f"{self.name}.{quote_identifier(name)}"


def _is_partially_written(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` was left by an interrupted write: an empty folder or one with uncommitted output."""
    if not files.is_folder(spark, path) or files.is_complete(spark, path):
        return False
    file_names = files.list_names(spark, path)
    return not file_names or "_temporary" in file_names
