"""Tests for CSV reading, writing, schema inference and cleaning."""

import csv
import random
from collections import Counter
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_matches_sql, assert_same_rows, collect_rows, settings
from tunetally.expected import get_expected_sql
from tunetally.extracts.copies import copy_to_csv
from tunetally.operators.cleaning import (
    PASCAL_CASE_RULES,
    PLACEHOLDER_COMPANIES,
    clean_table,
)
from tunetally.plans.exports import export_catalog_csv, export_database_to_csv
from tunetally.plans.preparation import (
    clean_csv_directory,
    clean_customers,
    csv_inventory,
    infer_csv_types,
)
from tunetally.quality.tables import compare_stores
from tunetally.schema import STORE_TABLES
from tunetally.sources.csv_files import list_csv_tables, read_csv, write_csv
from tunetally.sources.csv_types import read_csv_inferred
from tunetally.sources.store import MissingTable, Store

# Synthetic values that CSV readers and writers tend to mishandle.
EDGE_CASE_TEXTS = [
    "a\rb",
    "a\r\nb",
    "\n",
    " x ",
    "#c",
    "\\",
    'a\\"b',
    '"',
    '""',
    "\x00",
    "NA",
    "null",
    " ",
]
EDGE_CASE_TEXTS += ['a"\n",b', "é" * 9000]

SMALL_SPLITS_CONF = {"spark.sql.files.maxPartitionBytes": "2k"}


def read_csv_records(dataset: Path) -> list[list[str]]:
    """Read a dataset's part files in order, independently of Spark, skipping each header."""
    records = []
    for part in sorted(dataset.glob("part-*")):
        with part.open(newline="", encoding="utf-8") as file:
            records += list(csv.reader(file, strict=True))[1:]
    return records


def test_edge_case_text_round_trips(spark, tmp_path):
    rows = [(text, text) for text in EDGE_CASE_TEXTS] + [(None, None)]
    write_csv(
        spark.createDataFrame(rows, "`a.b` string, `c d` string"),
        str(tmp_path / "t.csv"),
    )
    assert_same_rows(collect_rows(read_csv(spark, str(tmp_path / "t.csv"))), rows)
    assert sorted(read_csv_records(tmp_path / "t.csv")) == sorted(
        [text or "", text or ""] for text, _ in rows
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reading_large_file_preserves_edge_case_text(spark, tmp_path, line_end):
    rng = random.Random(6)
    texts = [*EDGE_CASE_TEXTS[:-1], 'looks\n1,like,"a"\n\nrecord', None]
    rows = [(str(n), rng.choice(texts), rng.choice(texts)) for n in range(5000)] + [
        (None, None, None)
    ]
    with (tmp_path / "t.csv").open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=line_end).writerows(
            [("id", "a.b", f"two{line_end}lines"), *rows]
        )
    with settings(spark, SMALL_SPLITS_CONF):
        df = read_csv(spark, str(tmp_path / "t.csv"))
        assert df.columns == ["id", "a.b", "two\nlines"]
        assert collect_rows(df) == [
            tuple(text and text.replace(line_end, "\n") for text in row) for row in rows
        ]


# Synthetic files: CR line endings, a blank first line, newlines in quoted fields, and quotes in unquoted fields.
@pytest.mark.parametrize(
    ("header", "record", "name"),
    [
        ("id,name\r", "{},a\r", "a"),
        ("\nid,name\n", "{},a\n", "a"),
        ("id,name\r\n", '{},"a\r\nb"\r\n', "a\nb"),
        ("id,name\n", '{},a 12" disc\n', 'a 12" disc'),
    ],
)
def test_parsed_rows_are_independent_of_split_size(
    spark, tmp_path, header, record, name
):
    (tmp_path / "t.csv").write_bytes(
        (header + "".join(map(record.format, range(12_000)))).encode()
    )
    for conf in ({}, SMALL_SPLITS_CONF):
        with settings(spark, conf):
            assert collect_rows(read_csv(spark, str(tmp_path / "t.csv"))) == [
                (str(n), name) for n in range(12_000)
            ]


def test_file_without_multiline_fields_is_split_into_partitions(spark, tmp_path):
    (tmp_path / "t.csv").write_text(
        "id,name\n" + "".join(f'{n},"a, ""b"""\n' for n in range(1000))
    )
    with settings(spark, SMALL_SPLITS_CONF):
        df = read_csv(spark, str(tmp_path / "t.csv"), line_breaks=False)
        assert df.rdd.getNumPartitions() > 4
        assert_same_rows(collect_rows(df), [(str(n), 'a, "b"') for n in range(1000)])
        assert collect_rows(
            clean_csv_directory(spark, str(tmp_path), line_breaks=False)
        ) == [("t", 1000, 1000, 0, 0)]


def test_empty_file_has_no_columns_or_rows(spark, tmp_path):
    source, output = tmp_path / "in", tmp_path / "out"
    source.mkdir()
    (source / "a.csv").write_text("x\n1\n")
    (source / "z.csv").touch()
    write_csv(spark.range(3), str(output / "z.csv"))
    assert collect_rows(clean_csv_directory(spark, str(source), str(output))) == [
        ("a", 1, 1, 0, 0),
        ("z", 0, 0, 0, 0),
    ]
    for directory in (source, output):
        assert collect_rows(csv_inventory(spark, str(directory))) == [
            ("a", 1, 1),
            ("z", 0, 0),
        ]
    assert collect_rows(infer_csv_types(spark, str(source))) == [
        ("a", "x", 1, "integer", False)
    ]


@pytest.mark.parametrize("job", [clean_csv_directory, csv_inventory, infer_csv_types])
def test_underscore_prefixed_file_raises_error_with_file_name(spark, tmp_path, job):
    for name in ("a.csv", "_b.csv"):
        (tmp_path / name).write_text("x\n1\n")
    with pytest.raises(ValueError, match="_b.csv"):
        job(spark, str(tmp_path))


def test_single_column_table_preserves_null_rows(spark, tmp_path):
    written_df = write_csv(
        spark.createDataFrame([("a",), (None,), ("",)], "only string"),
        str(tmp_path / "t.csv"),
    )
    assert_same_rows(collect_rows(written_df), [("a",), (None,), (None,)])


def test_third_party_files_are_parsed_leniently(spark, tmp_path):
    text = "﻿Quantity,TrackId,UnitPrice,Note\r\n2.0,731.0,0.99,a\r\nmany,9223372036854775807,free,\r\n"
    (tmp_path / "InvoiceLine.csv").write_bytes(text.encode())
    lines_df = Store(spark, str(tmp_path))["invoice_lines"]
    assert lines_df.columns == ["quantity", "track_id", "unit_price", "note"]
    assert collect_rows(lines_df) == [
        (2, 731, Decimal("0.99"), "a"),
        (None, 2**63 - 1, None, None),
    ]
    with pytest.raises(MissingTable, match="invoices"):
        Store(spark, str(tmp_path))["invoices"]


def test_discovery_is_case_sensitive_and_not_recursive(spark, tmp_path):
    for name in (
        "one.csv",
        "parts.csv/part-0.csv",
        "LOUD.CSV",
        "notes.csv.txt",
        "deeper/two.csv",
        "._one.csv",
    ):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("a\n1\n")
    assert list_csv_tables(spark, str(tmp_path)) == ["one", "parts"]


def test_jobs_on_csv_export_match_expected_sql(spark, any_store, tmp_path):
    export_database_to_csv(spark, any_store, str(tmp_path), STORE_TABLES)
    assert (
        compare_stores(spark, any_store, str(tmp_path))
        .where("missing_rows + extra_rows > 0")
        .isEmpty()
    )
    for job in (csv_inventory, infer_csv_types, clean_csv_directory):
        assert_matches_sql(job(spark, str(tmp_path)), get_expected_sql(job), any_store)
    for source in (any_store, str(tmp_path)):
        assert_matches_sql(
            clean_customers(spark, source),
            get_expected_sql(clean_customers),
            any_store,
            ordered=True,
        )


def test_compare_stores_counts_dropped_duplicates_and_changed_rows(spark, odd_store):
    modified_df = Store(spark, odd_store).once("invoices").replace("Nulland", "nulland")
    diff_df = compare_stores(
        spark, odd_store, {"invoices": modified_df}, tables=["invoices"]
    )
    assert collect_rows(diff_df) == [("invoices", 13, 2, 1)]


def test_type_inference_checks_every_value_and_loads_losslessly(spark, tmp_path):
    columns = {
        "id": (["1", "-9223372036854775808"], "integer", [1, -(2**63)]),
        "wide": (["1", "9223372036854775808"], "integer", [Decimal(1), Decimal(2**63)]),
        "huge": (["1", "9" * 39], "integer", ["1", "9" * 39]),
        "price": (["2", "-0.125"], "decimal", [Decimal(2), Decimal("-0.125")]),
        "code": (["1171", "0171"], "text", ["1171", "0171"]),
        "padded": (["1", "2\n"], "text", ["1", "2\n"]),
        "at": (
            ["2026-03-08 02:30:00", ""],
            "timestamp",
            [datetime(2026, 3, 8, 2, 30), None],
        ),
        "never": (["", "2025-02-29 00:00:00"], "text", [None, "2025-02-29 00:00:00"]),
        "mixed": (["1", "2025-01-01 00:00:00"], "text", ["1", "2025-01-01 00:00:00"]),
        "blank": (["", ""], "empty", [None, None]),
    }
    raw_values, expected_types, expected_values = zip(*columns.values())
    with (tmp_path / "t.csv").open("w", newline="") as file:
        csv.writer(file).writerows([columns, *zip(*raw_values)])
    inferred = infer_csv_types(spark, str(tmp_path)).orderBy("column_no").collect()
    assert tuple(row.inferred_type for row in inferred) == expected_types
    assert collect_rows(read_csv_inferred(spark, str(tmp_path / "t.csv"))) == list(
        zip(*expected_values)
    )


def test_deduplicates_before_normalizing_name_case(spark):
    rows = [
        ("ann", "O'VENTOR", ""),
        ("ann", "O'VENTOR", None),
        ("ANN", "o'ventor", None),
        ("ǆo", None, "x"),
    ]
    cleaned_df = clean_table(
        spark.createDataFrame(rows, ["FirstName", "LastName", "Email"]),
        PASCAL_CASE_RULES,
    )
    assert collect_rows(cleaned_df) == [
        ("ǅo", None, "x"),
        ("Ann", "O'ventor", "Unknown"),
        ("Ann", "O'ventor", "Unknown"),
    ]


def test_placeholder_companies_are_uniform_and_independent_of_partitioning(spark):
    df = spark.range(8000).withColumn("company", F.lit(None).cast("string"))
    company_by_id = dict(collect_rows(clean_table(df)))
    assert company_by_id == dict(collect_rows(clean_table(df.repartition(5))))
    assert Counter(company_by_id.values()) == pytest.approx(
        dict.fromkeys(PLACEHOLDER_COMPANIES, 1000), rel=0.12
    )


def test_cleaning_sorts_output_and_is_idempotent(
    spark, odd_export, tmp_path, as_if_large
):
    clean_csv_directory(spark, odd_export, str(tmp_path))
    last_names = [
        record[2] for record in read_csv_records(tmp_path / "store_customers.csv")
    ]
    assert last_names == sorted(last_names)
    for summary in clean_csv_directory(spark, str(tmp_path)).collect():
        assert (summary.rows_written, summary.values_filled, summary.names_changed) == (
            summary.rows_read,
            0,
            0,
        )


@pytest.mark.parametrize("job", [clean_csv_directory, copy_to_csv])
def test_jobs_refuse_to_overwrite_their_input(spark, odd_export, job):
    with pytest.raises(ValueError, match="cannot be written over"):
        job(spark, odd_export, f"{odd_export}/")


def test_catalog_export_is_sorted(spark, sample_store, tmp_path, as_if_large):
    export_catalog_csv(spark, sample_store, str(tmp_path))
    sort_keys = [
        (record[4], record[3], int(record[0]))
        for record in read_csv_records(tmp_path / "catalog.csv")
    ]
    assert sort_keys == sorted(sort_keys)


def test_cleaning_shuffles_only_duplicate_candidates(spark, tmp_path, as_if_large):
    source, output = tmp_path / "in", tmp_path / "out"
    source.mkdir()
    (source / "t.csv").write_text(
        "id,name\n" + "".join(f"{n},a\n" for n in [*range(500), 7, 7])
    )
    assert collect_rows(clean_csv_directory(spark, str(source), str(output))) == [
        ("t", 502, 500, 0, 0)
    ]
    assert [int(record[0]) for record in read_csv_records(output / "t.csv")] == [
        *range(7),
        *range(8, 500),
        7,
    ]


@pytest.mark.parametrize("header", [["only"], ["one", "other"], ["last_name", "email"]])
def test_cleaning_counts_written_rows_without_rereading_output(
    spark, tmp_path, as_if_large, header
):
    source, output = tmp_path / "in", tmp_path / "out"
    source.mkdir()
    rows = [[text] * len(header) for text in [*EDGE_CASE_TEXTS, "", None] * 2]
    for table, records in (("t", rows), ("header_only", [])):
        with (source / f"{table}.csv").open("w", newline="", encoding="utf-8") as file:
            csv.writer(file, lineterminator="\n", quoting=csv.QUOTE_ALL).writerows(
                [header, *records]
            )
    summary = clean_csv_directory(spark, str(source), str(output))
    counts = collect_rows(summary.select("table_name", "rows_read", "rows_written"))
    assert_same_rows(
        counts, [("header_only", 0, 0), ("t", len(rows), len(EDGE_CASE_TEXTS) + 1)]
    )
    assert read_csv(spark, str(output / "t.csv")).count() == len(EDGE_CASE_TEXTS) + 1
    assert summary.inputFiles() == []


# The final AQE plan omits the row-hash scan when that scan finds no duplicates.
@pytest.mark.parametrize(("repeats", "scans"), [([], 1), ([7], 3)])
def test_duplicate_candidates_are_scanned_only_when_present(
    spark, tmp_path, capsys, as_if_large, repeats, scans
):
    (tmp_path / "t.csv").write_text(
        "id,name\n" + "".join(f"{n},\n" for n in [*range(500), *repeats])
    )
    cleaned_df = clean_table(read_csv(spark, str(tmp_path / "t.csv")), reread=True)
    assert_same_rows(collect_rows(cleaned_df), [(str(n), None) for n in range(500)])
    cleaned_df.explain()
    assert (
        capsys.readouterr().out.partition("== Initial Plan ==")[0].count("FileScan csv")
        == scans
    )


def test_hash_collision_does_not_drop_distinct_rows(spark):
    # Spark's hash skips nulls, so the first two rows collide.
    df = spark.createDataFrame(
        [("a", None), (None, "a"), ("", "a"), (None, None), ("", None)], ["x.y", "z"]
    )
    assert Counter(collect_rows(clean_table(df, reread=True))) == Counter(
        [("a", None), (None, "a"), (None, None)]
    )
