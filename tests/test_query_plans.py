"""Test physical plan properties that affect performance at scale but do not show up in results on small data."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.helpers import assert_matches_sql, settings
from tunetally.cli import find_jobs
from tunetally.expected import get_expected_sql
from tunetally.plans.preparation import deduplicate_store
from tunetally.plans.publishing import publish_playlist_report
from tunetally.plans.sales_fact import build_sales_fact
from tunetally.quality.tables import compare_stores
from tunetally.reports import best_sellers, catalogue, countries, segments, trends
from tunetally.scratch import materialize

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def plan_of(capsys):
    def get_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


@pytest.fixture
def steps_of(plan_of, monkeypatch):
    """Return a helper that captures the plan of each Parquet write and collect in a job, then its result's plan."""

    def capture_plans(job, spark, *job_args) -> list[str]:
        plans, dataframe_cls = [], type(spark.range(0))
        original_write = DataFrameWriter.parquet
        original_collect = dataframe_cls.collect

        def write_spy(writer, *args, **kwargs):
            plans.append(plan_of(writer._df))
            return original_write(writer, *args, **kwargs)

        def collect_spy(df):
            plans.append(plan_of(df))
            return original_collect(df)

        with monkeypatch.context() as patch:
            patch.setattr(DataFrameWriter, "parquet", write_spy)
            patch.setattr(dataframe_cls, "collect", collect_spy)
            result = job(spark, *job_args)
        return [*plans, plan_of(result)]

    return capture_plans


def find_plan_antipatterns(plans: list[str]) -> list[str]:
    unpartitioned_window = (
        r"windowspecdefinition\((?:specifiedwindowframe|[^,]* (?:ASC|DESC) )"
    )
    return re.findall(
        f"CartesianProduct|NestedLoop|Python|{unpartitioned_window}", "".join(plans)
    )


@pytest.mark.parametrize("job", find_jobs(["reports", "quality", "models"]).values())
def test_no_cartesian_products_python_udfs_or_unpartitioned_windows(
    spark, odd_store, steps_of, job
):
    assert not find_plan_antipatterns(
        steps_of(job, spark, *[odd_store] * (2 if job is compare_stores else 1))
    )


def test_detects_cross_join_before_materialization(spark, steps_of):
    assert find_plan_antipatterns(
        steps_of(
            lambda spark: materialize(
                spark.range(3).crossJoin(spark.range(3).toDF("other"))
            ),
            spark,
        )
    )


@pytest.mark.parametrize("job", [segments.segment_report, build_sales_fact])
def test_invoice_lines_are_scanned_in_only_two_plans(
    spark, skewed_store, steps_of, job
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert (
            sum(
                "invoice_lines.parquet" in plan
                for plan in steps_of(job, spark, skewed_store)
            )
            == 2
        )


def test_only_returned_playlist_report_is_sorted(spark, odd_store, steps_of):
    *intermediate_plans, result_plan = steps_of(
        publish_playlist_report, spark, odd_store
    )
    assert "rangepartitioning" in result_plan and "rangepartitioning" not in "".join(
        intermediate_plans
    )


def test_scans_prune_unused_columns(spark, skewed_store, steps_of):
    def get_scanned_columns(job) -> set[str]:
        plans = "".join(steps_of(job, spark, skewed_store))
        schemas = re.findall(
            rf"{re.escape(skewed_store)}.*?ReadSchema: (\S*)", plans, re.DOTALL
        )
        return set(re.findall(r"(\w+):", "".join(schemas)))

    assert get_scanned_columns(countries.revenue_by_country) == {
        "billing_country",
        "total",
    }
    assert get_scanned_columns(trends.cohort_retention) == {
        "invoice_id",
        "customer_id",
        "invoice_date",
        "total",
    }
    salted_join_columns = {
        "invoice_id",
        "customer_id",
        "total",
        "track_id",
        "genre_id",
        "genre_name",
    }
    assert get_scanned_columns(segments.segment_report) == salted_join_columns


def test_filters_are_pushed_down_past_deduplication(spark, odd_store, plan_of):
    assert (
        "PushedFilters: [IsNotNull(customer_id), IsNotNull(invoice_date)]"
        in plan_of(trends.cohort_retention(spark, odd_store))
    )


def test_top_k_limits_each_partition_and_broadcasts_only_candidates(
    spark, odd_store, steps_of
):
    candidates_plan, *other_plans = steps_of(best_sellers.top_tracks, spark, odd_store)
    top_ten_plans = "".join(other_plans)
    chart_plans = "".join(steps_of(trends.weekly_track_chart, spark, odd_store))
    assert (
        "TakeOrderedAndProject" in candidates_plan
        and "Arguments: 1000," in candidates_plan
    )
    assert "TakeOrderedAndProject" in top_ten_plans and re.search(
        r"row_number\(\), 10, Partial", chart_plans
    )
    assert "Broadcast" not in top_ten_plans + chart_plans


def test_deduplicated_store_gives_same_report_without_shuffling_invoice_lines(
    spark, odd_store, tmp_path, plan_of
):
    deduplicate_store(spark, odd_store, str(tmp_path))
    report = catalogue.composer_revenue(spark, str(tmp_path))
    assert "invoice_line_id" in plan_of(catalogue.composer_revenue(spark, odd_store))
    assert "invoice_line_id" not in plan_of(report)
    assert_matches_sql(report, get_expected_sql(catalogue.composer_revenue), odd_store)
