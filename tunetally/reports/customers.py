"""Reports on individual customers and their ages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetally.functions.draws import DEFAULT_SEED, random_integer
from tunetally.functions.labels import AGE_GROUPS, range_label
from tunetally.functions.money import reported
from tunetally.functions.text import full_name
from tunetally.operators.joins import lookup_join
from tunetally.operators.quantiles import with_quantile_scores
from tunetally.operators.ranking import top_k
from tunetally.reports.measures import (
    buyer_profiles,
    genre_sales,
    invoice_buyers,
    spend_per_customer,
)
from tunetally.sources.store import Source, Store


def top_customers(spark: SparkSession, source: Source, k: int = 10) -> DataFrame:
    """Return the top ``k`` customers by total spend, excluding unknown customers before the limit is applied.

    Duplicate rows are included, so a duplicated customer can appear more than once.
    Also available as a SQL view of the same name; see :mod:`tunetally.plans.sql_views`.
    """
    store = Store(spark, source)
    buyers = lookup_join(
        store["store_customers"], spend_per_customer(store["invoices"]), "customer_id"
    )
    top_rows = top_k(buyers, "total_revenue", k, ties=["customer_id"])
    return top_rows.select(
        full_name().alias("customer_name"), reported("total_revenue")
    )


def synthetic_age(seed: int = DEFAULT_SEED) -> Column:
    """Derive a deterministic age between 18 and 70 from ``customer_id``, for use when the store has no age data."""
    return random_integer(F.col("customer_id"), 18, 70, seed)


def customers_by_age(customers: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Return the row count (``copies``) per ``customer_id`` and recorded or synthetic ``age`` in whole years."""
    age = (
        F.col("age").try_cast("double")
        if "age" in customers.columns
        else synthetic_age(seed)
    )
    return customers.groupBy("customer_id", F.floor(age).alias("age")).agg(
        F.count("*").alias("copies")
    )


def age_group_report(
    spark: SparkSession,
    source: Source,
    groups: Sequence[tuple[int, int]] = AGE_GROUPS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return purchase counts and revenue by age group, using synthetic ages if there is no ``age`` column.

    Duplicate rows are included: each invoice row is counted once per matching customer row.
    Also available as a SQL view of the same name; see :mod:`tunetally.plans.sql_views`.
    """
    store = Store(spark, source)
    customer_ages = customers_by_age(store["store_customers"], seed)
    return (
        customer_ages.join(spend_per_customer(store["invoices"]), "customer_id")
        .groupBy(range_label(F.col("age"), groups).alias("age_group"))
        .agg(
            F.sum(F.col("purchase_count") * F.col("copies")).alias("purchase_count"),
            F.sum(F.col("total_revenue") * F.col("copies"))
            .cast("double")
            .alias("total_revenue"),
        )
        .orderBy("age_group")
    )


def customer_favourite_genre(spark: SparkSession, source: Source) -> DataFrame:
    """Return each buyer's top genre by line count and the number of distinct genres they purchased.

    Ties are broken by the smallest genre id. Duplicate rows are counted once.
    """
    store = Store(spark, source)
    sales = genre_sales(store, store.once("invoice_lines"), invoice_buyers(store))
    counts = sales.groupBy("customer_id", "genre_id").agg(F.count("*").alias("lines"))
    preferences = counts.groupBy("customer_id").agg(
        F.min_by("genre_id", F.struct(F.negative("lines"), "genre_id")).alias(
            "genre_id"
        ),
        F.max("lines").alias("line_count"),
        F.sum("lines").alias("all_line_count"),
        F.count("*").alias("genre_count"),
    )
    enriched = lookup_join(
        preferences, store["genres"], "genre_id", skew_of=store["tracks"]
    )
    return enriched.select(
        "customer_id",
        "genre_id",
        "genre_name",
        "line_count",
        "all_line_count",
        "genre_count",
    )


def customer_rfm_scores(
    spark: SparkSession, source: Source, levels: int = 5
) -> DataFrame:
    """Return each buyer's recency, frequency and monetary (RFM) quantile scores. Higher scores are better.

    Equal values get equal scores. Duplicate rows are counted once.
    """
    metrics = {
        "recency_score": F.negative("recency_days"),
        "frequency_score": F.col("purchase_count"),
        "spend_score": F.col("total_revenue"),
    }
    scored = with_quantile_scores(buyer_profiles(Store(spark, source)), metrics, levels)
    return scored.select(
        "customer_id",
        "recency_days",
        "purchase_count",
        reported("total_revenue"),
        *metrics
    )
