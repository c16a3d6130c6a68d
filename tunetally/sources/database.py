"""The common interface for database backends."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession


class Database(ABC):
    """A set of named tables that Spark tasks read and write directly."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def table_names(self) -> list[str]:
        """Return the sorted table names, excluding views."""

    @abstractmethod
    def read_table(self, name: str) -> DataFrame:
        """Read a full table, preserving the database's column names and types."""

    @abstractmethod
    def query(self, sql: str) -> DataFrame:
        """Run a query in the database's SQL dialect and return the full result."""

    @abstractmethod
    def replace_table(self, name: str, df: DataFrame) -> None:
        """Overwrite the table with ``df``, creating it if it does not exist."""
