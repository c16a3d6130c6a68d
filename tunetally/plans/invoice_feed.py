"""Batch jobs for the feed of new and corrected invoices, which arrive as raw CSV records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tunetally.functions.text import empty_strings_to_null
from tunetally.operators.joins import lookup_join, union_by_name
from tunetally.operators.ordered import Ordered
from tunetally.schema import ID, SCHEMAS, TIME, columns
from tunetally.scratch import materialize, output_folder, release
from tunetally.sources.invoice_records import (
    ARRIVAL_ORDER,
    INVOICE_COLUMNS,
    latest_records,
    parse_records,
    rejected_records,
    valid_records,
)
from tunetally.sources.parquet_files import parquet_path, write_parquet
from tunetally.sources.store import Source, Store
from tunetally.sources.versioned_table import VersionedTable


def load_invoice_csv(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Store every record with nine fields and a readable invoice id, typed, as ``output/loaded_invoices.parquet``.

    Other unreadable values become null, and ``unreadable_count`` says how many did.
    """
    parsed = parse_records(Store(spark, source)["invoice_csv_records"])
    loaded = parsed.where(F.col("invoice_id").isNotNull()).select(
        "record_id", *INVOICE_COLUMNS, "unreadable_count"
    )
    return write_parquet(
        loaded, parquet_path(output_folder(spark, output), "loaded_invoices")
    )


def quarantine_invoice_csv(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write each invalid record, unchanged and with its first validation error, to ``output/quarantine.parquet``."""
    rejected = rejected_records(
        parse_records(Store(spark, source)["invoice_csv_records"])
    )
    return write_parquet(
        rejected, parquet_path(output_folder(spark, output), "quarantine")
    )


def invoice_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return an invoice table with each source record's arrival time and id, both null for original invoices."""
    schema = StructType(
        [*SCHEMAS["invoices"], *columns(received_at=TIME, record_id=ID)]
    )
    return VersionedTable(spark, path, schema, ["invoice_id"])


def merge_records(table: VersionedTable, valid_df: DataFrame) -> None:
    """Upsert only records newer than the existing rows, so the result is independent of merge order."""
    latest = materialize(latest_records(valid_df))
    existing = table.read(near=latest).where(F.col("record_id").isNotNull())
    existing = existing.select("invoice_id", F.struct(*ARRIVAL_ORDER).alias("held"))
    candidates = latest.join(existing, "invoice_id", "left")
    table.upsert(
        candidates.where(
            F.col("held").isNull() | (F.struct(*ARRIVAL_ORDER) > F.col("held"))
        )
    )
    release(latest)


def upsert_invoices(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Upsert valid records into the invoice table in ``output`` and quarantine invalid ones.

    The table is initialized from the source's deduplicated invoices. A merge writes only the invoices it changes.
    """
    store = Store(spark, source)
    output = output_folder(spark, output)
    table = invoice_table(spark, f"{output}/invoices")
    if not table.exists():
        table.replace(union_by_name([table.read(), store.once("invoices")]))
    parsed = parse_records(store["invoice_csv_records"])
    rejected = rejected_records(parsed)
    VersionedTable(spark, f"{output}/rejected", rejected.schema, ["record_id"]).upsert(
        rejected
    )
    merge_records(table, valid_records(parsed))
    return table.read().select(INVOICE_COLUMNS)


def invoice_version_history(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write every invoice version with its validity period (SCD Type 2), so that past reports can be reproduced.

    The original invoice is the first version and has a null ``valid_from``. A record creates a new version only if
    it changes a value. Overwrites ``output/invoice_history.parquet``.
    """
    store = Store(spark, source)
    records = materialize(valid_records(parse_records(store["invoice_csv_records"])))
    corrected_ids = materialize(records.select("invoice_id").distinct())
    projection = empty_strings_to_null(SCHEMAS["invoices"])

    # Most invoices are never corrected, so they have a single version and can skip the sort.
    uncorrected = store.once("invoices").join(corrected_ids, "invoice_id", "left_anti")
    uncorrected = uncorrected.select(*projection, F.lit(1).alias("version_no"))
    originals = (
        lookup_join(store["invoices"], corrected_ids, "invoice_id", "left_semi")
        .select(projection)
        .distinct()
    )
    candidate_versions = union_by_name([materialize(originals), records])
    versions = (
        Ordered.by(
            candidate_versions, ARRIVAL_ORDER, within="invoice_id", skew_of=records
        )
        .previous("before", *INVOICE_COLUMNS)
        .where(~F.struct(*INVOICE_COLUMNS).eqNullSafe(F.col("before")))
        .running(version_no=F.lit(1))
        .following("after", "received_at")
        .rows()
    )
    history = union_by_name([uncorrected, versions]).select(
        "invoice_id",
        F.col("version_no").cast("int"),
        "customer_id",
        "invoice_date",
        "billing_country",
        "total",
        F.col("received_at").alias("valid_from"),
        F.col("after.received_at").alias("valid_to"),
    )
    return write_parquet(
        history, parquet_path(output_folder(spark, output), "invoice_history")
    )


def revenue_as_of(
    spark: SparkSession,
    source: Source,
    as_of: str = "2026-12-01 00:00:00",
    history: str | None = None,
) -> DataFrame:
    """Return the point-in-time invoice count and revenue per billing country, ignoring records after ``as_of``.

    Reads the version history from the path ``history``, or builds it first if no path is given.
    """
    versions = (
        invoice_version_history(spark, source)
        if history is None
        else spark.read.parquet(history)
    )
    as_of_ts = F.lit(as_of).cast(TIME)
    has_started = F.col("valid_from").isNull() | (F.col("valid_from") <= as_of_ts)
    has_not_expired = F.col("valid_to").isNull() | (F.col("valid_to") > as_of_ts)
    by_country = versions.where(has_started & has_not_expired).groupBy(
        "billing_country"
    )
    return by_country.agg(
        F.count("*").alias("invoice_count"),
        F.sum("total").cast("double").alias("total_revenue"),
    )
