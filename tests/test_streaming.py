"""Test that streaming jobs produce the same table regardless of arrival order, batch size and restarts."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.helpers import (
    to_arrow_table,
    assert_matches_sql,
    to_records,
    collect_rows,
    settings,
)
from tests.stores import make_edge_case_tables
from tunetally.expected import get_expected_sql
from tunetally.plans.invoice_feed import quarantine_invoice_csv
from tunetally.sources.versioned_table import VersionedTable
from tunetally.streaming import ingestion, live_reports, sessions
from tunetally.streaming.runtime import Pace, read_live_table

STREAMING_JOBS = [
    live_reports.stream_revenue_by_country,
    live_reports.stream_daily_revenue,
    live_reports.stream_customer_segments,
    live_reports.stream_top_tracks_per_genre,
    ingestion.stream_ingest_invoice_csv,
    ingestion.stream_dedup_invoice_lines,
    ingestion.stream_match_invoice_lines,
    sessions.stream_purchase_sessions,
]


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    """Limit shuffle partitions: each opens a state store on every query start, which dominates these tests' runtime."""
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


def write_stream_file(source: Path, table: str, rows: list[dict]) -> None:
    """Atomically add a Parquet file to the table's source directory."""
    table_dir = source / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow_table(table, rows), source / "arriving")
    (source / "arriving").rename(
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    )


def write_stream_batches(source: Path, tables: dict[str, list[dict]], num_batches: int):
    """Write the streamed tables in ``num_batches`` batches of randomly ordered rows, yielding after each."""
    rng = random.Random(11)
    shuffled = {
        name: rng.sample(rows, len(rows))
        for name, rows in tables.items()
        if name.startswith("invoice")
    }
    for name in ("tracks", "genres"):
        write_stream_file(source, name, tables[name])
    for batch_index in range(num_batches):
        for name, rows in shuffled.items():
            write_stream_file(source, name, rows[batch_index::num_batches])
        yield batch_index


@pytest.mark.parametrize(
    "stream",
    [live_reports.stream_revenue_by_country, ingestion.stream_dedup_invoice_lines],
)
def test_streams_support_csv_sources(spark, odd_store, odd_export, stream):
    assert_matches_sql(stream(spark, odd_export), get_expected_sql(stream), odd_store)


@pytest.mark.parametrize("stream", STREAMING_JOBS)
def test_stream_without_input_files_is_empty(spark, tmp_path, stream):
    for table in make_edge_case_tables():
        (tmp_path / f"{table}.parquet").mkdir()
    assert stream(spark, str(tmp_path)).isEmpty()


def test_invalid_records_are_quarantined_exactly_once(spark, tmp_path):
    source = tmp_path / "source"
    for _ in write_stream_batches(source, make_edge_case_tables(), 2):
        ingestion.stream_ingest_invoice_csv(spark, str(source), str(tmp_path))
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine")).drop("batch")
    assert_matches_sql(
        quarantine_df, get_expected_sql(quarantine_invoice_csv), str(source)
    )


def test_finding_few_unmatched_lines_avoids_shuffle(
    spark, tmp_path, monkeypatch, capsys
):
    original_upsert = VersionedTable.upsert

    def explain_and_upsert(table, df, *args, **kwargs):
        df.explain()
        original_upsert(table, df, *args, **kwargs)

    monkeypatch.setattr(VersionedTable, "upsert", explain_and_upsert)
    write_stream_file(tmp_path, "invoices", [{"invoice_id": n} for n in range(10_000)])
    write_stream_file(
        tmp_path,
        "invoice_lines",
        [{"invoice_line_id": n, "invoice_id": n} for n in range(10_001)],
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}):
        assert (
            ingestion.stream_match_invoice_lines(
                spark, str(tmp_path), str(tmp_path / "output")
            ).count()
            == 10_000
        )
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
    pending_df = VersionedTable.open(spark, str(tmp_path / "output" / "waiting")).read()
    assert collect_rows(pending_df.select("invoice_line_id")) == [(10_000,)]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_only_lines_with_missing_invoice_stay_pending(spark, tmp_path, broadcast_limit):
    def process_batch(invoice_ids: list, lines: list[tuple]) -> list[list[int]]:
        write_stream_file(
            tmp_path,
            "invoices",
            [{"invoice_id": invoice_id} for invoice_id in invoice_ids],
        )
        write_stream_file(
            tmp_path, "invoice_lines", to_records("invoice_line_id invoice_id", *lines)
        )
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
            matched_df = ingestion.stream_match_invoice_lines(
                spark, str(tmp_path), str(tmp_path / "output")
            )
        pending_df = VersionedTable.open(
            spark, str(tmp_path / "output" / "waiting")
        ).read()
        return [
            sorted(row.invoice_line_id for row in df.collect())
            for df in (matched_df, pending_df)
        ]

    # Synthetic data: invoices with only an id, null ids on both sides, and duplicates.
    lines = [(1, 1), (None, 1), (2, None), (3, 2), (3, 2), (4, 3)]
    assert process_batch([1, 1, None], lines) == [[1], [3, 4]]
    assert process_batch([2], [(3, 2), (5, 1), (6, 3)]) == [[1, 3, 5], [4, 6]]
    assert process_batch([1, 3], []) == [[1, 3, 4, 5, 6], []]


def test_late_invoice_merges_two_sessions(spark, tmp_path):
    def process_batch(*invoices: tuple[int, str]) -> list[tuple]:
        rows = [
            (invoice_id, 1, f"2026-03-08 {event_time}", "1.00")
            for invoice_id, event_time in invoices
        ]
        write_stream_file(
            tmp_path,
            "invoices",
            to_records("invoice_id customer_id invoice_date total", *rows),
        )
        session_rows = collect_rows(
            sessions.stream_purchase_sessions(
                spark, str(tmp_path), str(tmp_path / "output")
            )
        )
        return sorted(
            (f"{start:%X}", f"{end:%X}", count)
            for _, start, end, count, _ in session_rows
        )

    initial_sessions = [
        ("01:45:00", "01:45:00", 1),
        ("02:45:00", "02:45:00", 1),
        ("03:15:01", "03:15:01", 1),
    ]
    assert (
        process_batch((1, "01:45:00"), (2, "02:45:00"), (3, "03:15:01"))
        == initial_sessions
    )
    assert process_batch((4, "02:15:00"), (1, "01:45:00")) == [
        ("01:45:00", "02:45:00", 3),
        initial_sessions[2],
    ]
    assert process_batch((5, "01:20:00"), (6, "01:45:00"), (7, "03:00:00")) == [
        ("01:20:00", "03:15:01", 7)
    ]


def test_refund_restores_unchanged_track_to_top_k(spark, tmp_path):
    def process_batch(*sales: tuple[int, int]) -> list[int]:
        write_stream_file(
            tmp_path,
            "invoice_lines",
            to_records("track_id quantity unit_price", *[(*s, "1.00") for s in sales]),
        )
        top_tracks_df = live_reports.stream_top_tracks_per_genre(
            spark, str(tmp_path), str(tmp_path / "output"), k=2
        )
        return [row.track_id for row in top_tracks_df.orderBy("genre_rank").collect()]

    write_stream_file(
        tmp_path,
        "tracks",
        [{"track_id": track_id, "genre_id": 1} for track_id in range(1, 5)],
    )
    write_stream_file(tmp_path, "genres", [{"genre_id": 1}])
    assert process_batch((1, 9), (2, 5), (3, 4)) == [1, 2]
    assert process_batch((4, 6)) == [1, 4]
    assert process_batch((1, -6)) == [4, 2]


def test_file_with_old_modification_time_is_processed(spark, tmp_path):
    for file_index in range(2):
        write_stream_file(
            tmp_path, "invoices", [{"invoice_id": file_index, "total": "1.00"}]
        )
        if file_index:
            os.utime(tmp_path / "invoices.parquet" / "1.parquet", (1, 1))
        result_df = live_reports.stream_revenue_by_country(
            spark, str(tmp_path), str(tmp_path / "output")
        )
    assert collect_rows(result_df) == [(None, 2, 2.0)]


def test_stream_with_trigger_interval_keeps_running_and_is_readable(spark, tmp_path):
    source = str(tmp_path)
    output = str(tmp_path / "output")

    def wait_for_batch(batch_id: int) -> None:
        deadline = time.monotonic() + 60
        while not (
            tmp_path / "output" / "checkpoint" / "commits" / str(batch_id)
        ).exists():
            assert time.monotonic() < deadline
            time.sleep(0.1)

    write_stream_file(tmp_path, "invoices", [{"invoice_id": 0, "total": "1.00"}])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            live_reports.stream_revenue_by_country,
            spark,
            source,
            output,
            Pace(interval="1 second"),
        )
        try:
            wait_for_batch(0)
            write_stream_file(
                tmp_path, "invoices", [{"invoice_id": 1, "total": "2.00"}]
            )
            wait_for_batch(1)
            assert (
                collect_rows(read_live_table(spark, output)) == [(None, 2, 3.0)]
                and not future.done()
            )
        finally:
            for query in spark.streams.active:
                query.stop()


def test_streams_leave_session_config_unchanged(spark, odd_store):
    original_conf = spark.conf.getAll
    live_reports.stream_revenue_by_country(spark, odd_store)
    assert spark.conf.getAll == original_conf
