"""Reports by country: the customer's home country or the invoice's billing country.

Countries are compared exactly, so spellings that differ in case or whitespace are treated as different countries.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunetally.functions.labels import DEFAULT_SPEND_BANDS, SpendBands
from tunetally.functions.money import safe_divide, reported, sum_or_zero
from tunetally.functions.text import null_if_empty, fill_unknown
from tunetally.operators.ranking import top_rows_per_group, top_k
from tunetally.reports.measures import genre_sales, home_countries, spend_per_customer
from tunetally.sources.store import Source, Store


def top_countries(spark: SparkSession, source: Source, k: int = 10) -> DataFrame:
    """Return the top ``k`` home countries by customer count. Non-buyers and duplicate rows are included.

    Also available as a SQL view of the same name; see :mod:`tunetally.plans.sql_views`.
    """
    customers = Store(spark, source)["store_customers"]
    counts = customers.groupBy(fill_unknown("country")).agg(
        F.count("*").alias("customer_count")
    )
    return top_k(counts, "customer_count", k, ties=["country"])


def revenue_by_country(spark: SparkSession, source: Source) -> DataFrame:
    """Return total invoice revenue by billing country, in descending order.

    Duplicate rows are included. Invoices without a country form a null group, so the rows sum to the table's total.
    Also available as a SQL view of the same name; see :mod:`tunetally.plans.sql_views`.
    """
    invoices = Store(spark, source)["invoices"]
    totals = invoices.groupBy(null_if_empty("billing_country")).agg(
        F.sum("total").alias("total_revenue")
    )
    ordered = totals.orderBy(F.desc("total_revenue"), "billing_country")
    return ordered.select("billing_country", reported("total_revenue"))


def country_summary(spark: SparkSession, source: Source, k: int = 10) -> DataFrame:
    """Return distinct buyer counts and revenue for the top ``k`` home countries by buyer count.

    Revenue includes duplicate rows: each invoice row is counted once per matching customer row.
    """
    store = Store(spark, source)
    buyers = home_countries(store).join(
        spend_per_customer(store["invoices"]), "customer_id"
    )
    country_totals = buyers.groupBy("country").agg(
        F.count("*").alias("customer_count"),
        sum_or_zero(F.col("total_revenue") * F.col("copies"))
        .cast("double")
        .alias("total_revenue"),
    )
    return top_k(country_totals, "customer_count", k, ties=["country"])


def home_vs_billing_country(spark: SparkSession, source: Source) -> DataFrame:
    """Return buyer counts, invoice counts and revenue by home and billing country, to show cross-border sales.

    Duplicate rows are counted once, and invoices with no matching customer are excluded.
    """
    store = Store(spark, source)
    billing_totals = store.once("invoices").groupBy(
        "customer_id", fill_unknown("billing_country")
    )
    billing_totals = billing_totals.agg(
        F.count("*").alias("invoices"), F.sum("total").alias("total")
    )
    customer_countries = home_countries(store).select(
        "customer_id", F.col("country").alias("home_country")
    )
    return (
        billing_totals.join(customer_countries, "customer_id")
        .groupBy("home_country", "billing_country")
        .agg(
            F.count("*").alias("buyer_count"),
            F.sum("invoices").alias("invoice_count"),
            sum_or_zero("total").cast("double").alias("total_revenue"),
        )
    )


def country_segment_mix(
    spark: SparkSession, source: Source, bands: SpendBands = DEFAULT_SPEND_BANDS
) -> DataFrame:
    """Count customers by home country and spend segment, including non-buyers. Duplicate rows are counted once."""
    store = Store(spark, source)
    segments = spend_per_customer(store.once("invoices")).withColumn(
        "segment", bands.segment(F.col("total_revenue"))
    )
    customers = home_countries(store).join(segments, "customer_id", "left")
    return customers.groupBy("country").agg(
        *[
            F.count_if(F.col("segment") == name).alias(f"{name.lower()}_count")
            for name in ("Low", "Medium", "High")
        ],
        F.count_if(F.col("segment").isNull()).alias("never_bought_count"),
    )


def top_genre_per_country(spark: SparkSession, source: Source) -> DataFrame:
    """Return each billing country's top genre by deduplicated line count, with its share of lines. Ties are kept."""
    store = Store(spark, source)
    invoices = store.once("invoices").select("invoice_id", "billing_country")
    sales = genre_sales(store, store.once("invoice_lines"), invoices)
    counts = sales.groupBy("billing_country", "genre_id").agg(
        F.count("*").alias("line_count")
    )
    total_lines = F.sum("line_count").over(Window.partitionBy("billing_country"))
    top_rows = top_rows_per_group(
        counts.withColumn("line_share", safe_divide("line_count", total_lines)),
        ["billing_country"],
        "line_count",
    )
    enriched = top_rows.join(store["genres"], "genre_id")
    return enriched.select(
        "billing_country", "genre_id", "genre_name", "line_count", "line_share"
    )
