"""Reconcile invoices with their lines and the incoming feed. Duplicate rows are counted once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetally.functions.money import line_revenue, or_zero, reported, sum_or_zero
from tunetally.operators.id_bitmaps import from_bitmap, run_ends, run_starts, to_bitmap
from tunetally.operators.joins import lookup_join, union_by_name
from tunetally.operators.ordered import Ordered
from tunetally.operators.tasks import small_tasks
from tunetally.scratch import materialize
from tunetally.sources.invoice_records import HEADER, parse_records
from tunetally.sources.store import Source, Store


def reconcile_invoice_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return the invoice ids whose total does not reconcile with the sum of their line amounts.

    ``problem`` is the first matching category: no_invoice, no_lines, unknown_amount or mismatch.
    """
    store = Store(spark, source)
    with small_tasks(spark, store["invoices"], store["invoice_lines"]):
        return materialize(_find_mismatches(store))


def _find_mismatches(store: Store) -> DataFrame:
    invoices = store.once("invoices").select(
        "invoice_id", F.col("total").alias("invoice_total")
    )
    lines = store.once("invoice_lines").where(F.col("invoice_id").isNotNull())
    lines = lines.groupBy("invoice_id").agg(
        F.count("*").alias("line_count"),
        F.sum(line_revenue()).alias("lines_total"),
        F.bool_or(line_revenue().isNull()).alias("lacks_amount"),
    )
    joined = invoices.withColumn("is_booked", F.lit(True)).join(
        lines, "invoice_id", "full"
    )
    joined = joined.withColumn(
        "difference", F.col("invoice_total") - F.col("lines_total")
    )
    problem = (
        F.when(F.col("is_booked").isNull(), "no_invoice")
        .when(F.col("line_count").isNull(), "no_lines")
        .when(F.col("invoice_total").isNull() | F.col("lacks_amount"), "unknown_amount")
        .when(F.col("difference") != 0, "mismatch")
    )
    amount_cols = map(reported, ["invoice_total", "lines_total", "difference"])
    classified = joined.select(
        "invoice_id", problem.alias("problem"), or_zero("line_count"), *amount_cols
    )
    return classified.where(F.col("problem").isNotNull())


def invoice_number_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Return the gaps in the invoice id sequence and the number of orphaned lines in each.

    The boundaries of each run of consecutive existing ids are sorted together with the orphaned lines. A gap's line
    count is the difference in the running total between the adjacent runs, so the cost is independent of gap size.
    """
    store = Store(spark, source)
    lines = store["invoice_lines"]
    existing_bits = F.col("booked")
    bitmaps = to_bitmap(store["invoices"], "invoice_id", "booked")
    bitmaps = materialize(
        bitmaps.join(to_bitmap(lines, "invoice_id", "named"), "word", "full").fillna(0)
    )
    missing_ids = materialize(
        from_bitmap(
            bitmaps,
            F.col("named").bitwiseAND(F.bitwise_not(existing_bits)),
            "invoice_id",
        )
    )
    orphans_by_invoice = lookup_join(
        lines, missing_ids, "invoice_id", "left_semi"
    ).groupBy("invoice_id")
    boundaries_and_orphans = [
        from_bitmap(bitmaps, run_starts(existing_bits), "invoice_id").withColumn(
            "ends_run", F.lit(False)
        ),
        from_bitmap(bitmaps, run_ends(existing_bits), "invoice_id").withColumn(
            "ends_run", F.lit(True)
        ),
        orphans_by_invoice.agg(F.count_distinct("invoice_line_id").alias("lines")),
    ]
    boundaries = (
        Ordered.by(union_by_name(boundaries_and_orphans), ["invoice_id", "ends_run"])
        .running(orphans_so_far=F.col("lines"))
        .where(F.col("ends_run").isNotNull())
        .previous("before", "invoice_id", "orphans_so_far")
        .rows()
    )
    first_missing = F.try_add("before.invoice_id", F.lit(1))
    return boundaries.where(
        ~F.col("ends_run") & (first_missing < F.col("invoice_id"))
    ).select(
        first_missing.alias("first_missing"),
        (F.col("invoice_id") - 1).alias("last_missing"),
        (F.col("orphans_so_far") - F.col("before.orphans_so_far")).alias(
            "orphan_lines"
        ),
    )


def invoice_feed_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Count each input file's valid records for new invoices, valid records for existing ones and rejected records.

    Headers are not counted, so a header-only file produces a row of zeros.
    """
    store = Store(spark, source)
    existing_ids = store.once("invoices").select(
        "invoice_id", F.lit(True).alias("is_booked")
    )
    records = parse_records(store["invoice_csv_records"])
    is_header = F.col("record_text").eqNullSafe(HEADER).alias("is_header")
    valid_id = F.when(F.col("reason").isNull(), F.col("invoice_id")).alias("invoice_id")
    counts = (
        records.groupBy("file_name", valid_id, is_header)
        .count()
        .join(existing_ids, "invoice_id", "left")
    )
    conditions = {
        "new_records": F.col("invoice_id").isNotNull() & F.col("is_booked").isNull(),
        "booked_records": F.col("is_booked"),
        "rejected_records": F.col("invoice_id").isNull() & ~F.col("is_header"),
    }
    agg_exprs = [
        sum_or_zero(F.when(condition, F.col("count"))).alias(name)
        for name, condition in conditions.items()
    ]
    return counts.groupBy("file_name").agg(*agg_exprs)
