"""Resumable end-to-end pipeline from the store's database to published reports."""

import logging
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tunetally import files
from tunetally.operators.joins import union_by_name
from tunetally.operators.tasks import small_tasks
from tunetally.plans.preparation import clean_csv_table
from tunetally.plans.publishing import control_totals, results_database
from tunetally.reports import best_sellers, countries, customers, playlists, segments
from tunetally.reports.measures import revenue_per_track, spend_per_customer
from tunetally.schema import STORE_TABLES
from tunetally.scratch import output_folder
from tunetally.session import run_concurrently
from tunetally.sources.connect import open_database
from tunetally.sources.csv_files import CSV_TASK_BYTES, csv_path, write_csv
from tunetally.sources.database import Database
from tunetally.sources.literals import create_string_df
from tunetally.sources.parquet_files import parquet_path, write_parquet
from tunetally.sources.store import Source, Store

log = logging.getLogger(__name__)

PHASES = ("export", "clean", "reports", "load")


@dataclass(frozen=True)
class Sums:
    """A full-table aggregate reused by several reports."""

    compute: Callable[[DataFrame], DataFrame]
    table: str


PER_TRACK = Sums(revenue_per_track, "invoice_lines")
PER_CUSTOMER = Sums(spend_per_customer, "invoices")


@dataclass(frozen=True)
class Report:
    """A standard report with its control total column, input tables and optional shared aggregate."""

    compute: Callable[[SparkSession, Source], DataFrame]
    measure: str
    tables: tuple[str, ...]
    sums: Sums | None = None

    @property
    def name(self) -> str:
        return self.compute.__name__


REPORTS = (
    Report(countries.top_countries, "customer_count", ("store_customers",)),
    Report(countries.revenue_by_country, "total_revenue", ("invoices",)),
    Report(
        countries.country_summary,
        "total_revenue",
        ("store_customers", "invoices"),
        PER_CUSTOMER,
    ),
    Report(
        best_sellers.top_tracks,
        "total_revenue",
        ("invoice_lines", "tracks", "albums", "artists"),
        PER_TRACK,
    ),
    Report(
        best_sellers.top_genres,
        "total_revenue",
        ("invoice_lines", "tracks", "genres"),
        PER_TRACK,
    ),
    Report(
        customers.top_customers,
        "total_revenue",
        ("store_customers", "invoices"),
        PER_CUSTOMER,
    ),
    Report(
        customers.age_group_report,
        "total_revenue",
        ("store_customers", "invoices"),
        PER_CUSTOMER,
    ),
    Report(
        segments.segment_report,
        "avg_purchases",
        ("invoices", "invoice_lines", "tracks", "genres"),
        PER_CUSTOMER,
    ),
    Report(
        playlists.playlist_report,
        "track_revenue",
        ("playlists", "playlist_tracks", "tracks", "invoice_lines"),
        PER_TRACK,
    ),
)

# Columns that the reports read from the large shared tables. Not every store has an age column.
SHARED_COLUMNS = {
    "invoice_lines": ("invoice_id", "track_id", "unit_price", "quantity"),
    "invoices": ("invoice_id", "customer_id", "billing_country", "total"),
    "store_customers": ("customer_id", "first_name", "last_name", "country", "age"),
    "tracks": ("track_id", "track_name", "album_id", "genre_id", "composer"),
}

# Maps each table in the results database to its source report.
LOADS = {"top10_countries": "country_summary", "playlist_report": "playlist_report"}


class MissingInput(RuntimeError):
    """Raised when a stage is requested before its upstream stages have finished."""


@dataclass(frozen=True)
class Stage:
    """A unit of work with its output completeness check and upstream dependencies."""

    work: Callable[[], object]
    has_output: Callable[[], bool]
    needs: tuple[str, ...] = ()


class FullRun:
    """The stages of one output folder, named ``export/TABLE``, ``clean/TABLE``, ``reports/NAME`` and ``load/TABLE``.

    On success, a stage writes a completion marker (receipt) with a new run id and its inputs' run ids. It stays
    finished while its output is complete and those ids match, so rerunning a stage invalidates all downstream stages.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Database,
        output: str,
        results: Database,
        compress: bool = True,
    ):
        self.spark = spark
        self.store = Store(spark, source)
        self.output = output
        self.results = results
        self.compress = compress
        self.stages = self._plan()
        self._exported: dict[str, DataFrame] = {}

    def run(self, only: str | None = None) -> list[str]:
        """Run all unfinished stages, or rerun the phase or stage ``only``. Return the names of the executed stages."""
        if only is not None and only not in (*PHASES, *self.stages):
            raise ValueError(
                f"Unknown stage {only}; the phases are {', '.join(PHASES)}"
            )
        executed = []
        for phase in PHASES:
            names = [name for name in self.stages if name.startswith(f"{phase}/")]
            pending = [
                name
                for name in names
                if (only in (phase, name) if only else not self.is_finished(name))
            ]
            with small_tasks(
                self.spark, task_bytes=CSV_TASK_BYTES
            ), self._shared_by_reports(pending):
                run_concurrently(self.spark, self._run_stage, pending)
            executed += pending
        return executed

    def is_finished(self, name: str) -> bool:
        """Return whether the stage's output is complete and up to date with its inputs."""
        stage = self.stages[name]
        run_id, *input_ids = self._receipt(name)
        inputs_up_to_date = input_ids == self._input_ids(stage) and all(
            map(self.is_finished, stage.needs)
        )
        return bool(run_id) and inputs_up_to_date and stage.has_output()

    def summary(self) -> DataFrame:
        """Return each report's row count and measure total, computed from its stored output."""
        self._require("the summary", [f"reports/{report.name}" for report in REPORTS])
        totals = [
            control_totals(self._stored(report.name), report.name, report.measure)
            for report in REPORTS
        ]
        return union_by_name(totals).withColumnRenamed("name", "report_name")

    def _plan(self) -> dict[str, Stage]:
        export_dir = f"{self.output}/export"
        clean_dir = f"{self.output}/clean"

        def make_output_check(path: str) -> Callable[[], bool]:
            return partial(files.is_complete, self.spark, path)

        def export(table: str) -> None:
            write_csv(self.store[table], csv_path(export_dir, table), self.compress)

        def write_report(report: Report) -> None:
            write_parquet(
                report.compute(self.spark, self._exported),
                self._report_path(report.name),
            )

        def load(table: str) -> None:
            self.results.replace_table(table, self._stored(LOADS[table]))

        def is_loaded(table: str) -> bool:
            return table in map(str.lower, self.results.table_names())

        stages = {}
        for table in STORE_TABLES:
            clean = partial(
                clean_csv_table,
                self.spark,
                export_dir,
                table,
                clean_dir,
                compress=self.compress,
            )
            stages[f"export/{table}"] = Stage(
                partial(export, table), make_output_check(csv_path(export_dir, table))
            )
            stages[f"clean/{table}"] = Stage(
                clean,
                make_output_check(csv_path(clean_dir, table)),
                (f"export/{table}",),
            )
        for report in REPORTS:
            dependencies = tuple(f"export/{table}" for table in report.tables)
            stages[f"reports/{report.name}"] = Stage(
                partial(write_report, report),
                make_output_check(self._report_path(report.name)),
                dependencies,
            )
        for table, report_name in LOADS.items():
            dependencies = (f"reports/{report_name}",)
            stages[f"load/{table}"] = Stage(
                partial(load, table), partial(is_loaded, table), dependencies
            )
        return stages

    @contextmanager
    def _shared_by_reports(self, pending: Sequence[str]) -> Iterator[None]:
        """Persist the large tables and aggregates shared by the reports in ``pending``, so each is computed once.

        Spark substitutes the persisted aggregates for the matching subplan of each report. They are already
        partitioned by the reports' join key.
        """
        runnable = [
            name
            for name in pending
            if all(map(self.is_finished, self.stages[name].needs))
        ]
        reports = [report for report in REPORTS if f"reports/{report.name}" in runnable]
        export_store = Store(self.spark, f"{self.output}/export")
        self._exported = {
            table: export_store[table] for report in reports for table in report.tables
        }
        table_usage = Counter(table for report in reports for table in report.tables)
        shared_tables = {
            table: export_store[table].select(
                [name for name in column_names if name in export_store[table].columns]
            )
            for table, column_names in SHARED_COLUMNS.items()
            if table_usage[table] > 1
        }
        self._exported |= shared_tables
        agg_usage = Counter(report.sums for report in reports if report.sums)
        shared_aggs = [
            agg.compute(self._exported[agg.table])
            for agg, count in agg_usage.items()
            if count > 1
        ]
        with self._kept_on_disk(*shared_tables.values()), self._kept_on_disk(
            *shared_aggs
        ):
            yield

    @contextmanager
    def _kept_on_disk(self, *tables: DataFrame) -> Iterator[None]:
        """Eagerly persist ``tables`` to executor disk and unpersist them on exit."""

        def persist_eagerly(df: DataFrame) -> None:
            df.persist(StorageLevel.DISK_ONLY).select().write.mode("overwrite").format(
                "noop"
            ).save()

        try:
            run_concurrently(self.spark, persist_eagerly, tables)
            yield
        finally:
            for df in tables:
                df.unpersist()

    def _run_stage(self, name: str) -> None:
        stage = self.stages[name]
        self._require(name, stage.needs)
        input_ids = self._input_ids(stage)
        files.write_text(self.spark, self._receipt_path(name), "")
        log.info("Running %s", name)
        stage.work()
        files.write_text(
            self.spark,
            self._receipt_path(name),
            " ".join([uuid.uuid4().hex, *input_ids]),
        )

    def _require(self, target: str, dependencies: Sequence[str]) -> None:
        if missing := [
            dependency
            for dependency in dependencies
            if not self.is_finished(dependency)
        ]:
            raise MissingInput(
                f"Cannot make {target} in {self.output}: first run {', '.join(missing)}"
            )

    def _input_ids(self, stage: Stage) -> list[str]:
        return [self._receipt(dependency)[0] for dependency in stage.needs]

    def _receipt(self, name: str) -> list[str]:
        return (files.read_text(self.spark, self._receipt_path(name)) or "").split(" ")

    def _receipt_path(self, name: str) -> str:
        return f"{self.output}/receipts/{name}"

    def _report_path(self, name: str) -> str:
        return parquet_path(f"{self.output}/reports", name)

    def _stored(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self._report_path(name))


def open_full_run(
    spark: SparkSession,
    source: str | Database,
    output: str,
    results: str | Database | None = None,
    compress: bool = True,
) -> FullRun:
    """Return a run that writes its exports, cleaned tables, reports and completion markers to ``output``."""
    database = open_database(spark, source, STORE_TABLES)
    return FullRun(
        spark, database, output, results_database(spark, output, results), compress
    )


def run_all_reports(
    spark: SparkSession,
    source: str | Database,
    output: str | None = None,
    results: str | Database | None = None,
    compress: bool = True,
) -> DataFrame:
    """Export and clean every table, write the nine standard reports and load the results database.

    The reports read the raw export, not the cleaned tables. Reuse the same ``output`` to resume an interrupted run,
    or use a new one to report on newer data. The run keeps two CSV copies of the store, so the part files are
    gzipped unless ``compress`` is disabled.
    """
    run = open_full_run(spark, source, output_folder(spark, output), results, compress)
    run.run()
    return run.summary()


def run_stage(
    spark: SparkSession,
    source: str | Database,
    output: str,
    stage: str,
    results: str | Database | None = None,
    compress: bool = True,
) -> DataFrame:
    """Rerun one phase (export, clean, reports or load) or one stage, such as ``reports/top_genres``.

    Fails if an upstream stage has not finished. Returns one row per executed stage.
    """
    executed = open_full_run(spark, source, output, results, compress).run(only=stage)
    return create_string_df(
        spark, [[name] for name in executed], ["stage"], numbered="position"
    )
