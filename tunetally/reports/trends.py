"""Time series sales reports. Rows are deduplicated, and invoices without a date are excluded.

All windows run over data pre-aggregated by day, week or month, so the date range bounds their partition size.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunetally.functions.dates import (
    truncate_to_day,
    month_index,
    truncate_to_month,
    truncate_to_week,
)
from tunetally.functions.money import (
    line_revenue,
    or_zero,
    safe_divide,
    reported,
    sum_or_zero,
)
from tunetally.operators.joins import lookup_join
from tunetally.operators.ranking import top_k_per_group
from tunetally.reports.measures import (
    IS_DATED_PURCHASE,
    dated_purchases,
    monthly_revenue,
)
from tunetally.sources.store import Source, Store


def monthly_revenue_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly revenue, running total and year-over-year growth per billing country, zero-filling gaps."""
    window = Window.partitionBy("billing_country").orderBy("month_start")
    monthly = monthly_revenue(Store(spark, source).once("invoices"))
    gap_months = (
        month_index(F.lead("month_start").over(window)) - month_index("month_start") - 1
    )
    monthly = monthly.withColumn("quiet_months", F.coalesce(gap_months, F.lit(0)))
    gap_filled = monthly.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), "quiet_months"))
    ).select(
        "billing_country",
        F.add_months("month_start", F.col("offset")).alias("month_start"),
        *[
            F.when(F.col("offset") == 0, F.col(name)).otherwise(0).alias(name)
            for name in ("invoice_count", "revenue")
        ],
    )
    prior_year = F.lag("revenue", 12).over(window)
    return gap_filled.select(
        "billing_country",
        "month_start",
        "invoice_count",
        reported("revenue"),
        F.sum("revenue").over(window).cast("double").alias("running_revenue"),
        F.when(
            prior_year > 0, safe_divide(F.col("revenue") - prior_year, prior_year)
        ).alias("yearly_growth"),
    )


def rolling_active_buyers(
    spark: SparkSession, source: Source, days: int = 30
) -> DataFrame:
    """Return exact counts of daily buyers, buyers in the trailing ``days`` days and new buyers for each calendar day.

    A buyer is active from one purchase until the next, for at most ``days`` days. A buyer's spans never overlap, so
    the distinct count reduces to a sum. Spans with the same start and length are aggregated before being exploded.
    """
    invoices = Store(spark, source)["invoices"].where(IS_DATED_PURCHASE)
    purchases = invoices.select(
        "customer_id", truncate_to_day("invoice_date").alias("day")
    )
    window = Window.partitionBy("customer_id").orderBy("day")
    spans = purchases.distinct().select(
        "day",
        F.least(F.datediff(F.lead("day").over(window), "day"), F.lit(days)).alias(
            "length"
        ),
        F.lag("day").over(window).isNull().alias("is_new"),
    )
    spans = spans.groupBy("day", "length").agg(
        F.count("*").alias("buyers"), F.count_if("is_new").alias("new")
    )
    is_span_start = F.col("sale_date") == F.col("day")
    counts = (
        _explode_date_spans(spans)
        .groupBy("sale_date")
        .agg(
            F.sum(F.when(is_span_start, F.col("buyers"))).alias("day_buyers"),
            F.sum("buyers").alias(f"buyers_{days}d"),
            F.sum(F.when(is_span_start, F.col("new"))).alias("new_buyers"),
        )
    )
    date_range = purchases.agg(
        F.min("day").alias("day"),
        (F.datediff(F.max("day"), F.min("day")) + 1).alias("length"),
    )
    calendar = _explode_date_spans(date_range).select("sale_date")
    return calendar.join(counts, "sale_date", "left").select(
        "sale_date", *map(or_zero, counts.columns[1:])
    )


def weekly_track_chart(
    spark: SparkSession, source: Source, places: int = 10
) -> DataFrame:
    """Return each week's top tracks by revenue, with the previous week's rank and cumulative weeks in the chart."""
    store = Store(spark, source)
    lines = (
        store.once("invoice_lines")
        .select("invoice_id", "track_id", line_revenue().alias("revenue"))
        .dropna()
    )
    invoices = (
        store.once("invoices")
        .select("invoice_id", truncate_to_week("invoice_date").alias("week_start"))
        .dropna()
    )
    sales = lookup_join(lines, invoices, "invoice_id", skew_of=store["invoice_lines"])
    weekly = sales.groupBy("week_start", "track_id").agg(
        F.sum("revenue").alias("revenue")
    )
    chart = top_k_per_group(
        weekly, ["week_start"], "revenue", places, ties=["track_id"], rank="chart_rank"
    )
    window = Window.partitionBy("track_id").orderBy("week_start")
    charted_last_week = F.datediff("week_start", F.lag("week_start").over(window)) == 7
    return chart.select(
        "week_start",
        "chart_rank",
        "track_id",
        reported("revenue"),
        F.when(charted_last_week, F.lag("chart_rank").over(window)).alias(
            "previous_rank"
        ),
        F.row_number().over(window).cast("long").alias("weeks_in_chart"),
    )


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly active buyers, retention and revenue per cohort, grouping buyers by first purchase month."""
    monthly = dated_purchases(Store(spark, source)).groupBy(
        "customer_id", truncate_to_month("invoice_date").alias("month")
    )
    monthly = monthly.agg(F.sum("total").alias("spend"))
    monthly = monthly.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
    )
    months_since = (month_index("month") - month_index("cohort_month")).alias(
        "months_since"
    )
    cohorts = monthly.groupBy("cohort_month", months_since).agg(
        F.count("*").alias("active_buyers"), sum_or_zero("spend").alias("revenue")
    )
    # Every buyer is active in their first month, so the maximum active count equals the cohort size.
    cohorts = cohorts.withColumn(
        "cohort_size", F.max("active_buyers").over(Window.partitionBy("cohort_month"))
    )
    retention = safe_divide("active_buyers", "cohort_size").alias("retention")
    return cohorts.select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_buyers",
        retention,
        reported("revenue"),
    )


def _explode_date_spans(spans: DataFrame) -> DataFrame:
    """Explode each span into one row per ``sale_date``, covering ``length`` days starting at ``day``."""
    exploded = spans.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.col("length") - 1))
    )
    return exploded.withColumn("sale_date", F.date_add("day", F.col("offset")))
