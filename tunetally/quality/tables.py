"""Checks across all tables: column profiling, referential integrity and the impact of dirty data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunetally.functions.money import reported, sum_or_zero
from tunetally.functions.text import column, normalize_text, empty_strings_to_null
from tunetally.operators.joins import union_by_name
from tunetally.reports.measures import home_countries
from tunetally.schema import FOREIGN_KEYS, STORE_TABLES, ForeignKey, key_columns
from tunetally.sources.literals import create_string_df
from tunetally.sources.store import Source, Store


def profile_columns(
    spark: SparkSession, source: Source, tables: Sequence[str] = STORE_TABLES
) -> DataFrame:
    """Return the row count, null count, exact distinct count and mode frequency of every column, as stored.

    Each table is scanned once, and value counts are partially aggregated before the shuffle.
    """
    store = Store(spark, source)
    table_columns = [(table, name) for table in tables for name in store[table].columns]

    def unpivot_table(table: str) -> DataFrame:
        column_structs = [
            F.struct(
                F.lit(table_columns.index((table, name))).alias("position"),
                column(name).cast("string").alias("value"),
            )
            for name in store[table].columns
        ]
        return store[table].select(F.inline(F.array(column_structs)))

    non_null_count = F.when(F.col("value").isNotNull(), F.col("count"))
    metrics = {
        "row_count": F.sum("count"),
        "null_count": F.sum("count") - sum_or_zero(non_null_count),
        "distinct_count": F.count("value"),
        "top_count": F.max(non_null_count),
    }
    value_counts = (
        union_by_name(map(unpivot_table, tables))
        .groupBy("position", "value")
        .count()
        .groupBy("position")
    )
    profiles = value_counts.agg(
        *[metric.alias(name) for name, metric in metrics.items()]
    )
    column_lookup = create_string_df(
        spark, table_columns, ["table_name", "column_name"], numbered="position"
    )
    return (
        column_lookup.join(profiles, "position", "left")
        .drop("position")
        .fillna(0, list(metrics))
    )


def audit_references(
    spark: SparkSession, source: Source, links: Sequence[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """Count the null and orphaned values of every foreign key, which cause joins to silently drop rows."""
    store = Store(spark, source)

    def select_keys(fk_index: int, table: str, column_name: str) -> DataFrame:
        return store[table].select(
            F.lit(fk_index).alias("position"), F.col(column_name).alias("id")
        )

    child_keys = union_by_name(
        select_keys(i, fk.table, fk.column) for i, fk in enumerate(links)
    )
    parent_keys = union_by_name(
        select_keys(i, fk.parent, key_columns(fk.parent)[0])
        for i, fk in enumerate(links)
    )
    all_keys = child_keys.withColumn("is_child", F.lit(True)).unionByName(
        parent_keys.withColumn("is_child", F.lit(False))
    )
    key_stats = all_keys.groupBy("position", "id").agg(
        F.count_if("is_child").alias("rows"),
        F.bool_and("is_child").alias("has_no_parent"),
    )
    is_orphan = F.col("id").isNotNull() & F.col("has_no_parent")
    metrics = {
        "child_rows": F.sum("rows"),
        "null_rows": F.sum(F.when(F.col("id").isNull(), F.col("rows"))),
        "orphan_rows": F.sum(F.when(is_orphan, F.col("rows"))),
        "orphan_ids": F.count_if(is_orphan),
    }
    audits = key_stats.groupBy("position").agg(
        *[metric.alias(name) for name, metric in metrics.items()]
    )
    fk_lookup = create_string_df(
        spark,
        [fk[:2] for fk in links],
        ["child_table", "child_column"],
        numbered="position",
    )
    return (
        fk_lookup.join(audits, "position", "left")
        .drop("position")
        .fillna(0, list(metrics))
    )


def compare_stores(
    spark: SparkSession,
    source: Source,
    copy: Source,
    tables: Sequence[str] = STORE_TABLES,
) -> DataFrame:
    """Validate an export by counting each table's rows in ``source`` and its missing and extra rows in ``copy``.

    Rows are compared on all columns, including duplicate counts. Empty strings equal null, as CSV conflates the two.
    """
    source_store = Store(spark, source)
    target_store = Store(spark, copy)

    def compare_table(table: str) -> DataFrame:
        sides = [
            source_store[table].withColumn("_side", F.lit(1)),
            target_store[table].withColumn("_side", F.lit(-1)),
        ]
        row_counts = union_by_name(sides).groupBy(
            empty_strings_to_null(source_store[table].schema)
        )
        row_counts = row_counts.agg(
            F.count_if(F.col("_side") == 1).alias("_held"),
            F.sum("_side").alias("_lacking"),
        )
        return row_counts.agg(
            F.lit(table).alias("table_name"),
            sum_or_zero("_held").alias("row_count"),
            sum_or_zero(F.greatest("_lacking", F.lit(0))).alias("missing_rows"),
            sum_or_zero(F.greatest(F.negative("_lacking"), F.lit(0))).alias(
                "extra_rows"
            ),
        )

    return union_by_name(map(compare_table, tables))


def country_spelling_variants(spark: SparkSession, source: Source) -> DataFrame:
    """Return billing countries that differ from the most frequent spelling only in case or surrounding spaces.

    Reports group countries by exact match, so each variant's revenue is missing from the canonical spelling's row.
    Duplicate rows are included, as they are in those reports.
    """
    invoices = Store(spark, source)["invoices"].where(
        F.col("billing_country").isNotNull()
    )
    spellings = invoices.groupBy("billing_country").agg(
        F.count("*").alias("invoice_count"),
        sum_or_zero("total").cast("double").alias("total_revenue"),
    )
    frequency_window = Window.partitionBy(normalize_text("billing_country")).orderBy(
        F.desc("invoice_count"), "billing_country"
    )
    canonical_spelling = (
        F.first("billing_country").over(frequency_window).alias("usual_spelling")
    )
    with_canonical = spellings.select(
        "billing_country", canonical_spelling, "invoice_count", "total_revenue"
    )
    return with_canonical.where(F.col("billing_country") != F.col("usual_spelling"))


def cleaning_impact_by_country(spark: SparkSession, source: Source) -> DataFrame:
    """Return customer counts and revenue by home country, before and after deduplication.

    The standard reports include duplicate rows; ``overstated`` is the amount by which this inflates their revenue.
    """
    store = Store(spark, source)
    invoices = store["invoices"].groupBy("invoice_id", "customer_id", "total").count()
    spend = invoices.groupBy("customer_id").agg(
        F.sum(F.col("total") * F.col("count")).alias("raw"),
        F.sum("total").alias("clean"),
    )
    customers = home_countries(store).join(spend, "customer_id", "left")
    country_totals = customers.groupBy("country").agg(
        F.sum("copies").alias("raw_customers"),
        F.count("*").alias("clean_customers"),
        sum_or_zero(F.col("raw") * F.col("copies")).alias("raw_revenue"),
        sum_or_zero("clean").alias("clean_revenue"),
    )
    country_totals = country_totals.withColumn(
        "overstated", F.col("raw_revenue") - F.col("clean_revenue")
    )
    return country_totals.withColumns(
        {
            name: reported(name)
            for name in ("raw_revenue", "clean_revenue", "overstated")
        }
    )
