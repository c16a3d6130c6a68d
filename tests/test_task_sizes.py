"""Test that larger inputs increase the task count rather than the task size."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    settings,
)
from tunetally.expected import get_expected_sql
from tunetally.models.recommendations import recommend_tracks, recommendation_hit_rates
from tunetally.operators import set_similarity, tasks
from tunetally.plans.sql_views import read_view
from tunetally.quality.invoices import reconcile_invoice_totals
from tunetally.reports.baskets import tracks_bought_together
from tunetally.reports.playlists import similar_playlists

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def run_divided(spark, monkeypatch):
    """Run a job with one shuffle partition and a table twice the task size, and assert that it scales to more tasks."""

    def run(job, store: str, table: str):
        group_id = uuid.uuid4().hex
        tracker = spark.sparkContext.statusTracker()
        with monkeypatch.context() as patch, settings(
            spark, LARGE_DATA_CONF | {"spark.sql.shuffle.partitions": "1"}
        ):
            patch.setattr(
                tasks, "TASK_BYTES", os.path.getsize(f"{store}/{table}.parquet") // 2
            )
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", group_id)
            try:
                result_df = job(spark, store)
                result_df.collect()
            finally:
                spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        stages = [
            stage
            for job_id in tracker.getJobIdsForGroup(group_id)
            for stage in tracker.getJobInfo(job_id).stageIds
        ]
        assert (
            max(stage.numTasks for stage in map(tracker.getStageInfo, stages) if stage)
            >= 8
        )
        return result_df

    return run


def test_small_tasks_keeps_lower_limits_and_restores_config_on_error(spark):
    with settings(spark, {MAX_PARTITION_BYTES_KEY: "16m"}):
        original_conf = spark.conf.getAll
        with pytest.raises(RuntimeError, match="stopped"), tasks.small_tasks(
            spark, task_bytes=2**25
        ):
            with tasks.small_tasks(spark, task_bytes=2**20):
                assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == str(2**20)
            assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == "16m"
            raise RuntimeError("stopped")
        assert spark.conf.getAll == original_conf


def test_playlist_matching_prunes_singleton_lsh_buckets(spark, monkeypatch):
    original_candidates = set_similarity._candidates
    bucket_row_counts = []

    def spy_on_candidates(buckets, threshold):
        bucket_row_counts.append(buckets.count())
        return original_candidates(buckets, threshold)

    monkeypatch.setattr(set_similarity, "_candidates", spy_on_candidates)
    random_entries_df = spark.range(4000).select(
        F.col("id") % 200, F.pmod(F.xxhash64("id"), F.lit(1000))
    )
    store = {
        "playlists": spark.range(200).toDF("playlist_id"),
        "tracks": spark.range(1000).toDF("track_id"),
        "playlist_tracks": random_entries_df.toDF("playlist_id", "track_id"),
    }
    assert collect_rows(similar_playlists(spark, store)) == []
    assert bucket_row_counts[0] < 1000


def test_playlist_matching_task_count_scales_with_input(run_divided, skewed_store):
    pairs_df = run_divided(similar_playlists, skewed_store, "playlist_tracks")
    assert_matches_sql(pairs_df, get_expected_sql(similar_playlists), skewed_store)


def test_pair_counting_task_count_scales_with_input(run_divided, skewed_store):
    pairs_df = run_divided(tracks_bought_together, skewed_store, "invoice_lines")
    assert_matches_sql(pairs_df, get_expected_sql(tracks_bought_together), skewed_store)


def test_chained_views_task_count_scales_with_input(run_divided, skewed_store):
    assert_matches_sql(
        run_divided(read_view, skewed_store, "invoice_lines"),
        get_expected_sql(read_view),
        skewed_store,
    )


def test_reconciliation_task_count_scales_with_input(run_divided, skewed_store):
    discrepancies_df = run_divided(
        reconcile_invoice_totals, skewed_store, "invoice_lines"
    )
    assert_matches_sql(
        discrepancies_df, get_expected_sql(reconcile_invoice_totals), skewed_store
    )


@pytest.mark.parametrize("job", [recommend_tracks, recommendation_hit_rates])
def test_recommendation_task_count_scales_with_input(
    spark, run_divided, odd_store, job
):
    assert_same_rows(
        collect_rows(run_divided(job, odd_store, "invoice_lines")),
        collect_rows(job(spark, odd_store)),
    )
