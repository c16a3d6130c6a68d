"""Reports on customer support staff."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetally.functions.money import or_zero, reported
from tunetally.operators.hierarchy import roll_up
from tunetally.reports.measures import spend_per_customer
from tunetally.sources.store import Source, Store


def team_revenue_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Return each employee's hierarchy depth, with team size, customers and revenue rolled up over their subtree.

    Teams include the employee. Rows are deduplicated, and each member is counted once even if the hierarchy has cycles.
    """
    store = Store(spark, source)
    customers = store.once("store_customers").join(
        spend_per_customer(store.once("invoices")), "customer_id", "left"
    )
    rep_totals = customers.groupBy(F.col("support_rep_id").alias("employee_id")).agg(
        F.count("*").alias("customer_count"),
        F.sum("total_revenue").alias("total_revenue"),
    )
    staff = store["employees"].join(rep_totals, "employee_id", "left")
    team_size = F.lit(1).cast("long").alias("team_size")
    staff = staff.select(
        "employee_id",
        "reports_to",
        team_size,
        or_zero("customer_count"),
        or_zero("total_revenue"),
    )
    teams = roll_up(
        staff,
        "employee_id",
        "reports_to",
        ["team_size", "customer_count", "total_revenue"],
    )
    return teams.withColumn("total_revenue", reported("total_revenue"))
