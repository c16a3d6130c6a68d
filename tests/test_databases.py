"""Tests for consistent behaviour across database backends. Derby is embedded in the test JVM and needs no server."""

import sqlite3
import uuid
from contextlib import closing
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_matches_sql, assert_same_rows, collect_rows
from tunetally.expected import get_expected_sql
from tunetally.plans.exports import export_database_to_csv, extract_database_query
from tunetally.plans.publishing import publish_playlist_report, store_results
from tunetally.reports.countries import country_summary
from tunetally.reports.playlists import playlist_report
from tunetally.sources.connect import open_database
from tunetally.sources.sqlite_database import SqliteDatabase
from tunetally.sources.store import Store


@pytest.fixture(params=["folder", "catalog", "sqlite", "jdbc"])
def address(request, spark, tmp_path):
    if request.param == "catalog":
        name = f"test_{uuid.uuid4().hex}"
        spark.sql(f"CREATE DATABASE {name}")
        return f"catalog:{name}"
    path = tmp_path / "db"
    return {
        "folder": str(path),
        "sqlite": f"sqlite:{path}",
        "jdbc": f"jdbc:derby:{path};create=true",
    }[request.param]


def run_in_derby(spark, url: str, *statements: str) -> None:
    with closing(spark._jvm.java.sql.DriverManager.getConnection(url)) as connection:
        for statement in statements:
            connection.createStatement().execute(statement)


def run_in_sqlite(path, script: str) -> None:
    with closing(sqlite3.connect(path)) as connection:
        connection.executescript(script)


def test_replace_table_overwrites_and_round_trips(spark, address, odd_store):
    store = Store(spark, odd_store)
    database = open_database(spark, address)
    database.replace_table("invoices", store["genres"])
    tables = {
        "invoices": store["invoices"],
        "nothing": store["albums"].limit(0),
        "tracks": store["tracks"].repartition(3),
    }
    for name, df in tables.items():
        database.replace_table(name, df)

    reopened = open_database(spark, address)
    assert [name.lower() for name in reopened.table_names()] == list(tables)
    for name, df in tables.items():
        assert reopened.read_table(name).dtypes == df.dtypes
        assert_same_rows(collect_rows(reopened.read_table(name)), collect_rows(df))


def test_reports_read_directly_from_database(spark, address, odd_store):
    database = open_database(spark, address)
    for table in ("invoices", "store_customers"):
        database.replace_table(table, Store(spark, odd_store)[table])
    assert_matches_sql(
        country_summary(spark, address), get_expected_sql(country_summary), odd_store
    )


def test_catalog_views_are_not_listed_and_temporary_views_do_not_shadow_tables(
    spark, odd_store, tmp_path
):
    database = open_database(spark, str(tmp_path))
    database.replace_table("genres", Store(spark, odd_store)["genres"])
    spark.sql(
        f"CREATE VIEW {database.name}.named AS SELECT * FROM {database.name}.genres WHERE genre_name <> ''"
    )
    spark.range(1).createOrReplaceTempView("genres")
    assert database.table_names() == ["genres"]
    assert collect_rows(
        database.query("WITH g AS (SELECT * FROM genres) SELECT count(*) FROM g -- all")
    ) == [(6,)]
    assert collect_rows(database.query("SELECT count(*) FROM named")) == [(4,)]


def test_folder_database_recovers_from_failed_write(spark, tmp_path):
    with pytest.raises(Exception, match="stopped"):
        failing_df = spark.range(9).where(F.raise_error(F.lit("stopped")).isNull())
        open_database(spark, str(tmp_path)).replace_table("numbers", failing_df)
    database = open_database(spark, str(tmp_path))
    assert database.table_names() == []
    database.replace_table("numbers", spark.range(9))
    assert database.read_table("numbers").count() == 9


def test_jdbc_query_is_range_partitioned_and_export_skips_views(spark, tmp_path):
    url = f"jdbc:derby:{tmp_path}/db;create=true"
    run_in_derby(
        spark,
        url,
        "CREATE TABLE invoices (invoice_id BIGINT, customer_id BIGINT, invoice_date TIMESTAMP, total DECIMAL(18, 2))",
        "CREATE TABLE store_customers (customer_id BIGINT, email VARCHAR(9), country VARCHAR(9), support_rep_id INT)",
        "CREATE VIEW refunds AS SELECT * FROM invoices WHERE total < 0",
        "INSERT INTO invoices VALUES (1, 1, '2024-01-01 00:00:00', 1.5), (90, 2, NULL, -1), (NULL, 1, NULL, NULL)",
        "INSERT INTO store_customers VALUES (1, '', 'Brevia ', NULL), (1, '', 'Brevia ', NULL)",
    )
    result_df = extract_database_query(spark, url)
    assert result_df.rdd.getNumPartitions() == 8
    expected = [
        (1, 1, datetime(2024, 1, 1), Decimal("1.50"), "", "Brevia ", None),
        (90, 2, None, Decimal("-1.00"), None, None, None),
        (None, 1, None, None, "", "Brevia ", None),
    ]
    assert_same_rows(collect_rows(result_df), expected)
    row_counts_df = (
        export_database_to_csv(spark, url).select("table_name", "row_count").distinct()
    )
    assert_same_rows(
        collect_rows(row_counts_df), [("invoices", 3), ("store_customers", 2)]
    )


def test_sqlite_query_result_is_range_partitioned(spark, odd_store, tmp_path):
    database = SqliteDatabase(spark, str(tmp_path / "db"), rows_per_task=5)
    for table in ("invoices", "store_customers"):
        database.replace_table(table, Store(spark, odd_store)[table])
    result_df = extract_database_query(spark, database)
    assert result_df.rdd.getNumPartitions() == 3
    assert_matches_sql(result_df, get_expected_sql(extract_database_query), odd_store)


def test_sqlite_reads_edge_case_schemas(spark, tmp_path):
    run_in_sqlite(
        tmp_path / "db",
        """
        CREATE TABLE "Odd ""one" (Id INTEGER PRIMARY KEY AUTOINCREMENT, "a.b" NUMERIC(10,2), Cover BLOB, Loose, N INT);
        INSERT INTO "Odd ""one" VALUES (-5, 0.99, x'00ff', 1, 7), (9000000000000000000, 2, NULL, 0.1, 'n/a');
        CREATE TABLE Pairs (a INT, b INT, PRIMARY KEY (a, b)) WITHOUT ROWID;
        INSERT INTO Pairs VALUES (1, 2), (1, 3);
        CREATE VIEW Firsts AS SELECT DISTINCT a FROM Pairs;
        """,
    )
    database = SqliteDatabase(spark, str(tmp_path / "db"), rows_per_task=1)
    assert database.table_names() == ['Odd "one', "Pairs"]
    expected = [
        (-5, Decimal("0.99"), b"\x00\xff", 1.0, "7"),
        (9 * 10**18, Decimal(2), None, 0.1, "n/a"),
    ]
    assert collect_rows(database.read_table('Odd "one')) == expected
    assert collect_rows(database.read_table("Pairs")) == [(1, 2), (1, 3)]
    assert collect_rows(database.query("SELECT count(*), avg(b) FROM Pairs")) == [
        (2, 2.5)
    ]


def test_missing_sqlite_file_raises_and_is_not_created(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        export_database_to_csv(spark, f"sqlite:{tmp_path}/typo.db")
    assert not list(tmp_path.iterdir())
