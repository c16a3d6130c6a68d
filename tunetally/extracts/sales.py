"""Row-level extracts and aggregates of invoices, invoice lines and raw invoice records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetally.functions.casts import lenient_cast
from tunetally.functions.labels import DEFAULT_SPEND_BANDS
from tunetally.functions.money import line_revenue, to_double_or_zero, rounded_ratio
from tunetally.operators.joins import lookup_join
from tunetally.operators.ranking import balanced_sort, top_k, top_k_per_group
from tunetally.reports.measures import with_artist
from tunetally.reports.segments import customer_segments
from tunetally.schema import ID, MONEY
from tunetally.sources.store import Source, Store

_WEEKDAYS = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]


def invoice_amounts(spark: SparkSession, source: Source) -> DataFrame:
    """Return each invoice's total, with nulls replaced by 0."""
    return Store(spark, source)["invoices"].select(
        "invoice_id", to_double_or_zero("total")
    )


def invoices_as_text(spark: SparkSession, source: Source) -> DataFrame:
    """Return IDs and totals as strings, for tools that lose precision on 64-bit IDs."""
    invoices = Store(spark, source)["invoices"]
    return invoices.select(
        [F.col(name).cast("string") for name in ("invoice_id", "customer_id", "total")]
    )


def invoice_size_bands(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each invoice a spend band based on its own total."""
    band = DEFAULT_SPEND_BANDS.segment(F.col("total")).alias("band")
    return Store(spark, source)["invoices"].select("invoice_id", "total", band)


def invoices_by_total(spark: SparkSession, source: Source) -> DataFrame:
    """Return all invoices sorted by total in descending order."""
    return balanced_sort(
        Store(spark, source)["invoices"].select("invoice_id", "total"),
        [F.desc("total"), "invoice_id"],
    )


def largest_invoices(spark: SparkSession, source: Source, k: int = 10) -> DataFrame:
    """Return the top ``k`` invoices by total."""
    return top_k(Store(spark, source)["invoices"], "total", k, ties=["invoice_id"])


def largest_invoice_per_customer(spark: SparkSession, source: Source) -> DataFrame:
    """Return the largest invoice per customer ID, breaking ties by lowest invoice ID."""
    invoices = Store(spark, source)["invoices"].select(
        "customer_id", "invoice_id", "total"
    )
    return top_k_per_group(
        invoices, ["customer_id"], "total", 1, ties=["invoice_id"]
    ).drop("rank")


def receipt_addresses(spark: SparkSession, source: Source) -> DataFrame:
    """Return the receipt email address for each invoice with a matching customer."""
    store = Store(spark, source)
    emails = store.once("store_customers").select("customer_id", "email")
    return lookup_join(store["invoices"], emails, "customer_id").select(
        "invoice_id", "customer_id", "email"
    )


def segmented_invoices(spark: SparkSession, source: Source) -> DataFrame:
    """Join each invoice to its customer's spend segment, dropping unmatched invoices."""
    segments = customer_segments(spark, source).select("customer_id", "segment")
    invoices = lookup_join(Store(spark, source)["invoices"], segments, "customer_id")
    return invoices.select("invoice_id", "customer_id", "total", "segment")


def mean_invoice_per_customer(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean invoice total per customer ID, rounded to the nearest cent."""
    invoices = Store(spark, source)["invoices"].where(F.col("total").isNotNull())
    mean = rounded_ratio(F.sum("total"), F.count("*")).cast("double")
    return invoices.groupBy("customer_id").agg(mean.alias("mean_total"))


def revenue_by_city(spark: SparkSession, source: Source) -> DataFrame:
    """Sum invoice totals by billing city."""
    by_city = Store(spark, source)["invoices"].groupBy("billing_city")
    return by_city.agg(F.sum("total").cast("double").alias("total_revenue"))


def revenue_by_weekday(spark: SparkSession, source: Source) -> DataFrame:
    """Sum invoice totals by day of the week."""
    weekday = F.get(F.lit(_WEEKDAYS), F.weekday("invoice_date")).alias("weekday")
    return (
        Store(spark, source)["invoices"]
        .groupBy(weekday)
        .agg(F.sum("total").cast("double").alias("total_revenue"))
    )


def buyers_per_billing_country(spark: SparkSession, source: Source) -> DataFrame:
    """Return the exact count of distinct customer IDs per billing country."""
    by_country = Store(spark, source)["invoices"].groupBy("billing_country")
    return by_country.agg(F.count_distinct("customer_id").alias("buyer_count"))


def country_footprint(spark: SparkSession, source: Source) -> DataFrame:
    """Return customer and invoice row counts for each country present in both tables."""
    store = Store(spark, source)
    customer_counts = (
        store["store_customers"]
        .groupBy("country")
        .agg(F.count("*").alias("customer_count"))
    )
    invoices_by_country = store["invoices"].groupBy(
        F.col("billing_country").alias("country")
    )
    return customer_counts.join(
        invoices_by_country.agg(F.count("*").alias("invoice_count")), "country"
    )


def line_amounts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the revenue of each invoice line."""
    revenue = line_revenue().cast("double").alias("revenue")
    return Store(spark, source)["invoice_lines"].select("invoice_line_id", revenue)


def giveaway_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Return the invoice lines with a unit price of 0."""
    return Store(spark, source)["invoice_lines"].where(F.col("unit_price") == 0)


def credited_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Join each invoice line to its track, album and artist names, dropping unmatched lines."""
    store = Store(spark, source)
    name_columns = ["track_name", "album_title", "artist_name"]
    track_credits = with_artist(store, store["tracks"]).select(
        "track_id", *name_columns
    )
    return lookup_join(store["invoice_lines"], track_credits, "track_id").select(
        "invoice_line_id", *name_columns
    )


def line_totals_per_invoice(spark: SparkSession, source: Source) -> DataFrame:
    """Sum line revenue by invoice ID."""
    by_invoice = Store(spark, source)["invoice_lines"].groupBy("invoice_id")
    return by_invoice.agg(F.sum(line_revenue()).cast("double").alias("lines_total"))


def sales_per_price(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate line count, units sold and revenue by unit price."""
    by_price = Store(spark, source)["invoice_lines"].groupBy("unit_price")
    revenue = F.sum(line_revenue()).cast("double")
    return by_price.agg(
        F.count("*").alias("line_count"),
        F.sum("quantity").alias("units"),
        revenue.alias("revenue"),
    )


def incoming_invoice_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Leniently parse each raw record's first field as an ID, which also identifies most malformed records."""
    invoice_id = lenient_cast(F.substring_index("record_text", ",", 1), ID).alias(
        "invoice_id"
    )
    return Store(spark, source)["invoice_csv_records"].select("record_id", invoice_id)


def incoming_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Leniently parse each raw record's last field as an amount, or null if it is invalid."""
    total = (
        lenient_cast(F.substring_index("record_text", ",", -1), MONEY)
        .cast("double")
        .alias("total")
    )
    return Store(spark, source)["invoice_csv_records"].select("record_id", total)


def incoming_corrections(spark: SparkSession, source: Source) -> DataFrame:
    """Return the raw records, valid or not, that match an existing invoice ID, with that invoice's total."""
    booked_totals = (
        Store(spark, source)
        .once("invoices")
        .select("invoice_id", F.col("total").alias("booked_total"))
    )
    return lookup_join(incoming_invoice_ids(spark, source), booked_totals, "invoice_id")
