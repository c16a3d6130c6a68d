"""Test that pipeline stages run once, in dependency order, and rerun only when needed."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.helpers import assert_same_rows, to_records, collect_rows, write_store
from tunetally.plans.full_run import (
    SHARED_COLUMNS,
    MissingInput,
    open_full_run,
    run_all_reports,
    run_stage,
)
from tunetally.reports.countries import country_summary
from tunetally.reports.customers import age_group_report


def get_persisted_rdd_ids(spark) -> set[int]:
    return set(spark.sparkContext._jsc.getPersistentRDDs())


def find_cached_tables(df) -> set[str]:
    """Return the shared tables that the query plan reads as cached rows rather than as aggregates."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    leaf_columns = [
        tuple(leaves.apply(i).schema().fieldNames()) for i in range(leaves.size())
    ]
    return {
        table for table, columns in SHARED_COLUMNS.items() if columns in leaf_columns
    }


def test_stage_rerun_or_missing_output_reruns_downstream_stages(
    spark, odd_store, tmp_path
):
    pipeline = open_full_run(spark, odd_store, str(tmp_path))
    pipeline.run()
    assert pipeline.run(only="export/playlists") == ["export/playlists"]
    assert pipeline.run() == [
        "clean/playlists",
        "reports/playlist_report",
        "load/playlist_report",
    ]
    (tmp_path / "reports" / "country_summary.parquet" / "_SUCCESS").unlink()
    assert pipeline.run() == ["reports/country_summary", "load/top10_countries"]


def test_stage_with_missing_input_raises_descriptive_error(spark, odd_store, tmp_path):
    with pytest.raises(MissingInput, match="first run export/invoices"):
        run_stage(spark, odd_store, str(tmp_path), "reports/revenue_by_country")
    with pytest.raises(ValueError, match="Unknown stage"):
        run_stage(spark, odd_store, str(tmp_path), "polish")
    run_stage(spark, odd_store, str(tmp_path), "export/invoices")
    assert (
        run_stage(spark, odd_store, str(tmp_path), "reports/revenue_by_country").count()
        == 1
    )
    with pytest.raises(MissingInput, match="first run export/store_customers"):
        run_stage(spark, odd_store, str(tmp_path), "reports")


def test_source_ages_propagate_to_stored_report(spark, tmp_path):
    # Synthetic data: a duplicate customer, a customer with a null age and an invoice with a null customer ID.
    store = write_store(
        tmp_path / "store",
        store_customers=to_records("customer_id", (1,), (1,), (2,), (3,)),
        invoices=to_records(
            "invoice_id customer_id total",
            (1, 1, "2"),
            (2, 2, "3"),
            (3, 3, "5"),
            (4, None, "7"),
        ),
    )
    customers_path = f"{store}/store_customers.parquet"
    pq.write_table(
        pq.read_table(customers_path).append_column("age", [[20, 20, 21, None]]),
        customers_path,
    )
    pipeline = open_full_run(spark, store, str(tmp_path))
    pipeline.run(only="export")
    pipeline.run(only="reports")
    stored_report = spark.read.parquet(
        str(tmp_path / "reports" / "age_group_report.parquet")
    )
    assert_same_rows(
        collect_rows(stored_report),
        collect_rows(age_group_report(spark, pipeline.store.source)),
    )
    assert sorted(collect_rows(stored_report.select("total_revenue"))) == [
        (5.0,),
        (7.0,),
    ]


@pytest.mark.parametrize(
    ("options", "suffix"), [({}, ".gz"), ({"compress": False}, ".csv")]
)
def test_export_and_clean_outputs_are_compressed_unless_disabled(
    spark, odd_store, tmp_path, options, suffix
):
    for phase in ("export", "clean"):
        run_stage(spark, odd_store, str(tmp_path), f"{phase}/invoices", **options)
        assert {
            part.suffix for part in (tmp_path / phase / "invoices.csv").glob("part-*")
        } == {suffix}
