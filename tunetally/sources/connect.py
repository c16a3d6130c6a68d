"""Helpers for opening a database from its address."""

from collections.abc import Collection

from pyspark.sql import SparkSession

from tunetally.sources.catalog_database import CatalogDatabase
from tunetally.sources.database import Database
from tunetally.sources.jdbc_database import JdbcDatabase
from tunetally.sources.sqlite_database import SqliteDatabase


def is_database_address(address: str) -> bool:
    """Return whether ``address`` is a database URL rather than a folder path."""
    return address.startswith(("jdbc:", "sqlite:", "catalog:"))


def open_database(
    spark: SparkSession, address: str | Database, include: Collection[str] | None = None
) -> Database:
    """Open the database at ``jdbc:...``, ``sqlite:PATH`` or ``catalog:NAME``.

    Any other address is a folder whose ``TABLE.parquet`` datasets, or those in ``include``, become a catalog database.
    """
    if isinstance(address, Database):
        return address
    scheme, _, name = address.partition(":")
    if not is_database_address(address):
        return CatalogDatabase.over_folder(spark, address, include)
    if scheme == "jdbc":
        return JdbcDatabase(spark, address)
    return (
        SqliteDatabase(spark, name)
        if scheme == "sqlite"
        else CatalogDatabase(spark, name)
    )
