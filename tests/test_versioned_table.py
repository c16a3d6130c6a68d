"""Tests for ``VersionedTable``, using a dictionary as the reference model for upserts."""

import random

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, collect_rows
from tunetally import files
from tunetally.schema import ID, TEXT, columns
from tunetally.sources.versioned_table import VersionedTable

SCHEMA = columns(key=TEXT, value=ID)


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(
        spark, str(tmp_path / "table"), SCHEMA, ["key"], buckets=2, kept_commits=2
    )


def test_upserts_and_deletes_persist_across_compactions(spark, table):
    rng, expected = random.Random(4), {}
    assert not table.exists() and table.read().isEmpty()
    for version in range(8):
        *upsert_keys, delete_key = rng.sample([None, "", "a", "b", "c", "d"], 3)
        updates_df = spark.createDataFrame(
            [(key, version) for key in upsert_keys], SCHEMA
        )
        table.upsert(
            updates_df, deleted=spark.createDataFrame([(delete_key,)], "key string")
        )
        expected = {
            k: v for k, v in expected.items() if k != delete_key
        } | dict.fromkeys(upsert_keys, version)
        assert_same_rows(collect_rows(table.read()), list(expected.items()))


def test_small_upserts_preserve_base_files_and_keep_storage_bounded(
    spark, table, tmp_path
):
    def make_single_row_df(value: int):
        return spark.sql(f"SELECT '7' AS key, {value} AS value")

    def list_part_files() -> set:
        return set((tmp_path / "table").rglob("part-*"))

    table.replace(spark.range(1000).selectExpr("id AS key", "0 AS value"))
    base_files = list_part_files()
    for value in range(50):
        table.upsert(make_single_row_df(value))
        assert (
            base_files < list_part_files()
            and len(list_part_files()) <= len(base_files) + 6
        )
    assert len({path.parent.name for path in list_part_files() - base_files}) == 1

    pruned_df = table.read(near=make_single_row_df(0))
    assert len({path.split("/")[-2] for path in pruned_df.inputFiles()}) == 1
    assert (
        collect_rows(pruned_df.where("value > 0")) == [("7", 49)]
        and table.read().count() == 1000
    )


def test_commits_from_previous_process_are_never_removed(
    spark, table, tmp_path, monkeypatch
):
    table.replace(spark.createDataFrame([("a", 0)], SCHEMA))
    (existing_file,) = (tmp_path / "table").rglob("part-*")
    monkeypatch.setattr(files, "_own_folders", set())
    for _ in range(3):
        table.upsert(table.read().limit(0), deleted=table.read())
    assert existing_file.exists() and table.read().isEmpty()


def test_replayed_version_overwrites_first_attempt(spark, table):
    table.upsert(spark.createDataFrame([("a", 1)], SCHEMA), version=0)
    table.upsert(spark.createDataFrame([("b", 2)], SCHEMA), version=1)
    table.upsert(spark.createDataFrame([("c", 3)], SCHEMA), version=1)
    assert_same_rows(collect_rows(table.read()), [("a", 1), ("c", 3)])
    assert collect_rows(table.read(before=1)) == [("a", 1)]


@pytest.mark.parametrize("write", [VersionedTable.upsert, VersionedTable.replace])
def test_failed_write_preserves_previous_version(spark, table, write):
    table.replace(spark.createDataFrame([("0", -1)], SCHEMA))
    failing_col = F.when(F.col("id") < 90, F.col("id")).otherwise(
        F.raise_error(F.lit("stopped"))
    )
    with pytest.raises(Exception, match="stopped"):
        write(
            table,
            spark.range(100, numPartitions=4).select(
                F.col("id").alias("key"), failing_col.alias("value")
            ),
        )
    assert collect_rows(table.read()) == [("0", -1)]
    table.upsert(spark.createDataFrame([("1", 1)], SCHEMA))
    assert_same_rows(collect_rows(table.read()), [("0", -1), ("1", 1)])
