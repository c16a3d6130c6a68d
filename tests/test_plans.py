"""Test the return values, output files and reruns of jobs that write data."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    with_store_database,
    to_records,
    collect_rows,
    write_store,
)
from tests.stores import make_edge_case_tables
from tunetally.expected import get_expected_sql
from tunetally.extracts.copies import database_inventory
from tunetally.plans import (
    exports,
    full_run,
    invoice_feed,
    preparation,
    publishing,
    restatement,
    sales_fact,
)
from tunetally.sources.invoice_records import parse_records
from tunetally.sources.store import Store

WRITE_JOBS = [
    with_store_database(exports.export_database_to_csv),
    exports.export_catalog_csv,
    preparation.deduplicate_store,
    publishing.publish_top_countries,
    publishing.publish_revenue_by_country,
    publishing.publish_playlist_report,
    publishing.store_results,
    sales_fact.build_sales_fact,
    invoice_feed.load_invoice_csv,
    invoice_feed.quarantine_invoice_csv,
    invoice_feed.upsert_invoices,
    invoice_feed.invoice_version_history,
    restatement.restate_monthly_revenue,
    full_run.run_all_reports,
]


@pytest.mark.parametrize(
    "job", [invoice_feed.upsert_invoices, restatement.restate_monthly_revenue]
)
@pytest.mark.parametrize("file_names", [["a.csv", "b.csv"], ["b.csv", "a.csv"]])
def test_incremental_merge_is_independent_of_file_order(
    spark, odd_store, tmp_path, job, file_names
):
    store = Store(spark, odd_store)
    for file_name in file_names:
        batch = store["invoice_csv_records"].where(F.col("file_name") == file_name)
        result = job(
            spark,
            {"invoices": store["invoices"], "invoice_csv_records": batch},
            str(tmp_path),
        )
    assert_matches_sql(result, get_expected_sql(job), odd_store)


def test_restatement_writes_only_changed_months(spark, tmp_path):
    def restate_and_get_months() -> set[date]:
        restatement.restate_monthly_revenue(spark, store, str(tmp_path))
        commit_path = max((tmp_path / "monthly_revenue").iterdir()) / "rows"
        return {
            row.month_start
            for row in spark.read.schema("month_start date")
            .parquet(str(commit_path))
            .collect()
        }

    # Pad each month with enough extra countries that a few corrections do not trigger compaction.
    tables = make_edge_case_tables()
    months = [
        f"{year}-{month:02}-01 00:00:00"
        for year in range(2020, 2027)
        for month in range(1, 13)
    ]
    padding_rows = [
        (10_000 + n, month, f"Land {n // len(months)}")
        for n, month in enumerate(months * 20)
    ]
    tables["invoices"] += to_records(
        "invoice_id invoice_date billing_country", *padding_rows
    )
    restatement.restate_monthly_revenue(
        spark, write_store(tmp_path / "a", invoices=tables["invoices"]), str(tmp_path)
    )
    store = write_store(tmp_path / "b", **tables)
    assert restate_and_get_months() == {
        date(2022, 1, 1),
        date(2023, 1, 1),
        date(2024, 6, 1),
        date(2026, 1, 1),
    }
    assert restate_and_get_months() == set()


def test_restatement_after_new_invoices_matches_full_refresh(spark, tmp_path):
    invoices = to_records(
        "invoice_id invoice_date total",
        (1, "2026-01-05 00:00:00", "1.00"),
        (2, "2026-02-05 00:00:00", "7.00"),
        (3, "2026-01-06 00:00:00", "2.00"),
    )
    corrections = to_records(
        "record_id received_at record_text",
        (1, "2026-10-01 00:00:00", "2,,2026-03-05 00:00:00,,,,,,7.00"),
    )
    restatement.restate_monthly_revenue(
        spark, write_store(tmp_path / "a", invoices=invoices[:1]), str(tmp_path)
    )
    store = write_store(
        tmp_path / "b", invoices=invoices, invoice_csv_records=corrections
    )
    assert_same_rows(
        collect_rows(
            restatement.restate_monthly_revenue(spark, store, str(tmp_path)).drop(
                "billing_country"
            )
        ),
        [
            (date(2026, 1, 1), 2, 3.0, 0.0),
            (date(2026, 2, 1), 0, 0.0, -7.0),
            (date(2026, 3, 1), 1, 7.0, 7.0),
        ],
    )


def test_any_table_in_source_directory_can_be_listed_exported_and_queried(
    spark, tmp_path
):
    source = str(tmp_path / "source")
    for table in ("genres", "gift_cards"):
        spark.range(2).write.parquet(f"{source}/{table}.parquet")
    assert collect_rows(database_inventory(spark, source)) == [
        ("genres", 1, 2),
        ("gift_cards", 1, 2),
    ]
    assert ("gift_cards", "id", 2, 0, 2) in collect_rows(
        exports.export_database_to_csv(spark, source)
    )
    assert collect_rows(
        exports.extract_database_query(spark, source, "SELECT sum(id) FROM gift_cards")
    ) == [(1,)]


def test_published_csv_uses_decimal_notation_and_preserves_sort_order(
    spark, odd_store, tmp_path
):
    report = publishing.publish_revenue_by_country(spark, odd_store, str(tmp_path))
    assert_matches_sql(
        report,
        get_expected_sql(publishing.publish_revenue_by_country),
        odd_store,
        ordered=True,
    )
    (part_file,) = (tmp_path / "revenue_by_country.csv").glob("part-*")
    lines = part_file.read_text().splitlines()
    assert (
        lines[:2] == ["billing_country,total_revenue", "Brevia,10000000000027.49"]
        and lines[-1] == "Nulland,"
    )


def test_read_sales_year_prunes_other_partitions(spark, odd_store, tmp_path):
    sales_fact.build_sales_fact(spark, odd_store, str(tmp_path))
    for part_file in (tmp_path / "sales_fact.parquet" / "sale_year=2026").glob(
        "part-*"
    ):
        part_file.write_text(
            "not Parquet: made up so that reading this year would fail"
        )
    sales_2023 = sales_fact.read_sales_year(spark, str(tmp_path), 2023)
    assert sorted(row.invoice_line_id for row in sales_2023.collect()) == [5, 6]


def test_very_long_records_are_parsed(spark):
    # Synthetic records that would cause a stack overflow in a backtracking regex.
    records = [
        '1,2,,"' + 'x""' * 200_000 + '",,,,,3',
        "," * 200_000,
        '"' + "x" * 500_000,
    ]
    parsed = parse_records(
        spark.createDataFrame([(record,) for record in records], "record_text string")
    )
    actual = collect_rows(parsed.select("reason", F.length("billing_address")))
    assert actual == [(None, 400_000), ("field_count", None), ("bad_quoting", None)]
