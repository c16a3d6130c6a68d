"""Incremental restatement of monthly revenue for late-arriving and corrected invoices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, LongType

from tunetally.functions.dates import truncate_to_month
from tunetally.functions.money import reported, sum_or_zero
from tunetally.functions.text import null_if_empty
from tunetally.operators.joins import lookup_join, union_by_name
from tunetally.plans.invoice_feed import invoice_table, merge_records
from tunetally.reports.measures import monthly_revenue
from tunetally.schema import TEXT, columns
from tunetally.scratch import materialize, output_folder
from tunetally.sources.invoice_records import parse_records, valid_records
from tunetally.sources.store import Source, Store
from tunetally.sources.versioned_table import VersionedTable

_KEYS = ["month_start", "billing_country"]

# Totals as originally booked, deltas from corrections, and a checksum of the booked rows.
_MONTHLY_SCHEMA = columns(
    month_start=DateType(),
    billing_country=TEXT,
    invoice_count=LongType(),
    revenue=DecimalType(38, 2),
    count_change=LongType(),
    revenue_change=DecimalType(38, 2),
    checksum=DecimalType(38, 0),
)


def restate_monthly_revenue(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Apply the invoice records to the monthly revenue per country in ``output``; return totals and revenue deltas.

    A month's booked invoices are aggregated on the first run, and again only if their checksum changes. Only changed
    rows are written. Corrections are persisted, so the job is idempotent and handles out-of-order records: an
    incremental run gives the same result as a first run on the same invoices and records.
    """
    store = Store(spark, source)
    output = output_folder(spark, output)
    booked = store["invoices"].withColumn(
        "billing_country", null_if_empty("billing_country")
    )
    monthly_table = VersionedTable(
        spark, f"{output}/monthly_revenue", _MONTHLY_SCHEMA, _KEYS
    )
    corrections_table = invoice_table(spark, f"{output}/corrections")
    merge_records(
        corrections_table, valid_records(parse_records(store["invoice_csv_records"]))
    )
    existing = monthly_table.read()
    corrected = corrections_table.read()
    superseded = lookup_join(
        booked, corrected.select("invoice_id"), "invoice_id", "left_semi"
    ).dropDuplicates(["invoice_id"])
    subtotals = union_by_name(
        [
            _booked_totals(existing, booked),
            _monthly_deltas(corrected, 1),
            _monthly_deltas(superseded, -1),
        ]
    )
    changed = materialize(_changed_totals(existing, subtotals))
    is_empty = (F.col("invoice_count") == 0) & (F.col("count_change") == 0)
    monthly_table.upsert(changed.where(~is_empty), deleted=changed.where(is_empty))

    return monthly_table.read().select(
        *_KEYS,
        (F.col("invoice_count") + F.col("count_change")).alias("invoice_count"),
        (F.col("revenue") + F.col("revenue_change"))
        .cast("double")
        .alias("total_revenue"),
        reported("revenue_change"),
    )


def _booked_totals(existing: DataFrame, booked: DataFrame) -> DataFrame:
    """Return the booked totals and their checksums. Unlike deduplication, a checksum does not shuffle invoices."""
    invoices = booked.withColumn(
        "month_start", truncate_to_month("invoice_date")
    ).dropna(subset="month_start")
    row_hash = F.xxhash64("invoice_id", "billing_country", "total").cast(
        _MONTHLY_SCHEMA["checksum"].dataType
    )
    checksums = materialize(
        invoices.groupBy(_KEYS).agg(F.sum(row_hash).alias("checksum"))
    )
    signed_checksums = union_by_name(
        [
            checksums,
            existing.select("month_start", F.negative("checksum").alias("checksum")),
        ]
    )
    changed_months = (
        signed_checksums.groupBy("month_start")
        .agg(F.sum("checksum").alias("drift"))
        .where("drift <> 0")
    )
    has_changed = F.col("month_start").isin(
        [row.month_start for row in changed_months.collect()]
    )
    unchanged = existing.where(~has_changed).select(*_KEYS, "invoice_count", "revenue")
    return union_by_name(
        [
            checksums,
            unchanged,
            monthly_revenue(invoices.where(has_changed).dropDuplicates(["invoice_id"])),
        ]
    )


def _monthly_deltas(invoices: DataFrame, sign: int) -> DataFrame:
    deltas = sign * F.col("invoice_count"), sign * F.col("revenue")
    return (
        monthly_revenue(invoices)
        .select(*_KEYS, *deltas)
        .toDF(*_KEYS, "count_change", "revenue_change")
    )


def _changed_totals(existing: DataFrame, subtotals: DataFrame) -> DataFrame:
    """Sum ``subtotals`` by month and country and return the rows that differ from ``existing``."""
    value_columns = [name for name in _MONTHLY_SCHEMA.names if name not in _KEYS]
    combined = union_by_name(
        [
            subtotals,
            existing.withColumnsRenamed(
                {name: f"stored_{name}" for name in value_columns}
            ),
        ]
    )
    totals = combined.groupBy(_KEYS).agg(
        *[
            sum_or_zero(name).alias(name)
            for name in combined.columns
            if name not in _KEYS
        ]
    )
    return totals.where(
        " OR ".join(f"{name} <> stored_{name}" for name in value_columns)
    )
