"""Reports that segment buyers by spend: Low, Medium and High."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunetally.functions.labels import DEFAULT_SPEND_BANDS, SpendBands
from tunetally.functions.money import reported, rounded_ratio
from tunetally.functions.text import null_if_empty
from tunetally.operators.joins import lookup_join
from tunetally.operators.ordered import Ordered
from tunetally.operators.ranking import top_rows_per_group, top_k_per_group
from tunetally.reports.measures import dated_purchases, genre_sales, spend_per_customer
from tunetally.scratch import materialize
from tunetally.sources.store import Source, Store

NO_SEGMENT = "None"


def customer_segments(
    spark: SparkSession, source: Source, bands: SpendBands = DEFAULT_SPEND_BANDS
) -> DataFrame:
    """Return each buyer's spend, purchase count and segment.

    Rows are not deduplicated. Unknown customer IDs are kept, and invoices with a null ID are grouped as one buyer.
    """
    return _segment_buyers(Store(spark, source), bands)


def segment_avg_purchases(
    spark: SparkSession, source: Source, bands: SpendBands = DEFAULT_SPEND_BANDS
) -> DataFrame:
    """Return each segment's buyer count and average purchases per buyer. Rows are not deduplicated."""
    return _mean_purchases(customer_segments(spark, source, bands))


def segment_genre_counts(
    spark: SparkSession, source: Source, bands: SpendBands = DEFAULT_SPEND_BANDS
) -> DataFrame:
    """Count invoice lines per segment and genre name, regardless of quantity.

    Rows are not deduplicated: a line is counted once for each matching invoice row.
    """
    store = Store(spark, source)
    return _genre_counts(store, _segment_buyers(store, bands))


def segment_report(
    spark: SparkSession, source: Source, bands: SpendBands = DEFAULT_SPEND_BANDS
) -> DataFrame:
    """Return each segment's average purchase count and most purchased genre, with one row per tied genre."""
    store = Store(spark, source)
    buyers = materialize(_segment_buyers(store, bands))
    report = _mean_purchases(buyers).join(
        top_rows_per_group(_genre_counts(store, buyers), ["segment"], "genre_count"),
        "segment",
    )
    report = report.select(
        "segment", "avg_purchases", F.col("genre_name").alias("top_genre")
    )
    return report.orderBy("segment", "top_genre")


def segment_report_single(
    spark: SparkSession, source: Source, bands: SpendBands = DEFAULT_SPEND_BANDS
) -> DataFrame:
    """Return each segment's average purchase count and a single top genre, breaking ties by ascending name.

    Intermediate results remain queryable as the temporary views ``customer_segments``, ``segment_avg_purchases``,
    ``segment_genre_counts`` and ``segment_top_genre``.
    """
    store = Store(spark, source)
    buyers = materialize(_segment_buyers(store, bands))
    buyers.createOrReplaceTempView("customer_segments")
    _mean_purchases(buyers).createOrReplaceTempView("segment_avg_purchases")
    _genre_counts(store, buyers).createOrReplaceTempView("segment_genre_counts")
    top_genres = top_k_per_group(
        spark.table("segment_genre_counts"),
        ["segment"],
        "genre_count",
        1,
        ties=["genre_name"],
    )
    top_genres.select(
        "segment", F.col("genre_name").alias("top_genre")
    ).createOrReplaceTempView("segment_top_genre")
    report = spark.table("segment_avg_purchases").join(
        spark.table("segment_top_genre"), "segment"
    )
    return report.select("segment", "avg_purchases", "top_genre").orderBy("segment")


def segment_upgrade_dates(
    spark: SparkSession, source: Source, bands: SpendBands = DEFAULT_SPEND_BANDS
) -> DataFrame:
    """Return when each buyer's cumulative spend first reached Medium and High, regardless of later refunds.

    Rows are deduplicated, and invoices with the same timestamp are ordered by ID.
    """
    store = Store(spark, source)
    purchases = dated_purchases(store).select(
        "customer_id", "invoice_date", "invoice_id", "total"
    )
    history = Ordered.by(
        purchases,
        ["invoice_date", "invoice_id"],
        within="customer_id",
        skew_of=store["invoices"],
    )
    history = history.running(spend=F.col("total"), position=F.lit(1)).rows()
    reached_medium = F.col("spend") >= bands.medium
    reached_high = F.col("spend") >= bands.high
    return history.groupBy("customer_id").agg(
        F.min("invoice_date").alias("first_purchase_at"),
        F.min(F.when(reached_medium, F.col("invoice_date"))).alias("medium_at"),
        F.min(F.when(reached_high, F.col("invoice_date"))).alias("high_at"),
        F.min(F.when(reached_high, F.col("position"))).alias("invoices_to_high"),
    )


def segment_migration(
    spark: SparkSession, source: Source, bands: SpendBands = DEFAULT_SPEND_BANDS
) -> DataFrame:
    """Count buyers per segment transition between consecutive calendar years.

    Segments are based on each year's spend alone, with "None" for a year without invoices. Rows are deduplicated.
    """
    store = Store(spark, source)
    year = F.col("sale_year")
    yearly = dated_purchases(store).groupBy(
        "customer_id", F.year("invoice_date").alias("sale_year")
    )
    yearly = yearly.agg(bands.segment(F.sum("total")).alias("segment"))

    # Each active year emits an incoming transition, plus an outgoing one if the next year has no purchases.
    window = Window.partitionBy("customer_id").orderBy(year)
    prev_segment = F.when(
        F.lag(year).over(window) == year - 1, F.lag("segment").over(window)
    ).otherwise(NO_SEGMENT)
    is_active_next_year = F.lead(year).over(window).eqNullSafe(year + 1)
    incoming = F.struct(
        year,
        F.col("before").alias("from_segment"),
        F.col("segment").alias("to_segment"),
    )
    outgoing = F.struct(
        (year + 1).alias("sale_year"),
        F.col("segment").alias("from_segment"),
        F.lit(NO_SEGMENT).alias("to_segment"),
    )
    transitions = yearly.withColumns(
        {"before": prev_segment, "stays": is_active_next_year}
    ).select(
        F.inline(
            F.when(F.col("stays"), F.array(incoming)).otherwise(
                F.array(incoming, outgoing)
            )
        )
    )

    customer_invoices = store["invoices"].where(F.col("customer_id").isNotNull())
    first_year, last_year = customer_invoices.agg(
        F.year(F.min("invoice_date")), F.year(F.max("invoice_date"))
    ).first()
    observed = transitions.where(
        (year > F.lit(first_year)) & (year <= F.lit(last_year))
    )
    return observed.groupBy("sale_year", "from_segment", "to_segment").agg(
        F.count("*").alias("customer_count")
    )


def _segment_buyers(store: Store, bands: SpendBands) -> DataFrame:
    buyers = spend_per_customer(store["invoices"])
    segment = bands.segment(F.col("total_revenue")).alias("segment")
    return buyers.select(
        "customer_id", reported("total_revenue"), "purchase_count", segment
    )


def _mean_purchases(buyers: DataFrame) -> DataFrame:
    mean = rounded_ratio(F.sum("purchase_count"), F.count("*")).cast("double")
    return buyers.groupBy("segment").agg(
        F.count("*").alias("buyer_count"), mean.alias("avg_purchases")
    )


def _genre_counts(store: Store, buyers: DataFrame) -> DataFrame:
    segmented = lookup_join(
        store["invoices"].select("invoice_id", "customer_id"), buyers, "customer_id"
    )
    weighted = segmented.groupBy("invoice_id").agg(
        F.max("segment").alias("segment"), F.count("*").alias("copies")
    )
    sales = genre_sales(store, store["invoice_lines"], weighted)
    line_counts = sales.groupBy("segment", "genre_id").agg(
        F.sum("copies").alias("lines")
    )
    with_genre_names = line_counts.join(store["genres"], "genre_id")
    return with_genre_names.groupBy("segment", null_if_empty("genre_name")).agg(
        F.sum("lines").alias("genre_count")
    )
