"""Expose the store's tables and standard reports as Spark SQL views.

``views/NAME.sql`` defines the view ``NAME``, which returns the same rows as the report of that name.

The views rely on adaptive query execution (AQE) to handle skewed keys. AQE can split a skewed join only if both
sides come directly from a shuffle, so aggregates that are joined back to detail rows use a ``REBALANCE`` hint.
"""

import re
from collections.abc import Iterable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetally.operators.tasks import small_tasks
from tunetally.reports.customers import customers_by_age
from tunetally.schema import SCHEMAS, STORE_TABLES
from tunetally.scratch import materialize
from tunetally.sources.store import Source, Store

# Maps each report view to the tables and views it depends on.
REPORT_VIEWS = {
    "top_countries": ["store_customers"],
    "revenue_by_country": ["invoices"],
    "track_sales": ["invoice_lines"],
    "top_tracks_by_name": ["track_sales", "tracks", "albums", "artists"],
    "top_genres": ["track_sales", "tracks", "genres"],
    "playlist_report": ["track_sales", "tracks", "playlists", "playlist_tracks"],
    "customer_spend": ["invoices"],
    "top_customers": ["customer_spend", "store_customers"],
    "age_group_report": ["customer_spend", "customer_ages"],
    "customer_segments": ["customer_spend"],
    "segment_avg_purchases": ["customer_segments"],
    "segment_genre_counts": [
        "customer_segments",
        "invoices",
        "invoice_lines",
        "tracks",
        "genres",
    ],
    "segment_top_genre": ["segment_genre_counts"],
    "segment_report_single": ["segment_avg_purchases", "segment_top_genre"],
}

NON_BUYERS_BY_COUNTRY = """
    SELECT coalesce(nullif(country, ''), 'Unknown') AS country, count(*) AS customer_count
    FROM (SELECT DISTINCT customer_id, country FROM store_customers) ANTI JOIN customer_spend USING (customer_id)
    GROUP BY ALL
"""


def register_views(
    spark: SparkSession,
    source: Source,
    names: Iterable[str] = (*STORE_TABLES, *REPORT_VIEWS),
) -> None:
    """Register temporary views for the given tables, reports and their dependencies, without materializing data."""
    store, registered = Store(spark, source), set()

    def register_view(name: str) -> None:
        if name in registered:
            return
        registered.add(name)
        if name in REPORT_VIEWS:
            for dependency in REPORT_VIEWS[name]:
                register_view(dependency)
            df = spark.sql(
                (resources.files(__package__) / "views" / f"{name}.sql").read_text(
                    encoding="utf-8"
                )
            )
        elif name == "customer_ages":
            df = customers_by_age(store["store_customers"])
        else:
            df = store[name]
        df.createOrReplaceTempView(name)

    for name in names:
        register_view(name)


def run_sql(
    spark: SparkSession, source: Source, query: str = NON_BUYERS_BY_COUNTRY
) -> DataFrame:
    """Run a Spark SQL query after registering the tables and report views it references.

    The default query counts customers with no purchases by home country.
    """
    tokens = set(re.findall(r"\w+", query.lower()))
    register_views(
        spark, source, [name for name in (*SCHEMAS, *REPORT_VIEWS) if name in tokens]
    )
    return spark.sql(query)


def read_view(
    spark: SparkSession, source: Source, view: str = "segment_report_single"
) -> DataFrame:
    """Materialize a report view from its upstream views, preserving its row order."""
    register_views(spark, source, [view])
    with small_tasks(spark, *map(spark.table, _resolve_base_tables(view))):
        materialized = materialize(
            spark.table(view).withColumn("_position", F.monotonically_increasing_id())
        )
    return materialized.orderBy("_position").drop("_position")


def _resolve_base_tables(name: str) -> set[str]:
    return (
        {name}
        if name not in REPORT_VIEWS
        else set().union(*map(_resolve_base_tables, REPORT_VIEWS[name]))
    )
