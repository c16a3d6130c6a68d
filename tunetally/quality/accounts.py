"""Entity resolution for customer accounts. Duplicate rows are counted once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetally.functions.money import sum_or_zero
from tunetally.functions.text import normalize_text, full_name
from tunetally.operators.components import connected_components
from tunetally.operators.duplicates import with_representative
from tunetally.operators.edit_distance import edit_distance_join
from tunetally.operators.joins import lookup_join
from tunetally.reports.measures import spend_per_customer
from tunetally.scratch import materialize
from tunetally.sources.store import Source, Store


def match_similar_customers(
    spark: SparkSession, source: Source, max_distance: int = 2
) -> DataFrame:
    """Return account pairs with the same postal code and full names within edit distance ``max_distance``.

    Names are trimmed and lowercased before comparison. Accounts with no name or no postal code are excluded.
    """
    customers = (
        Store(spark, source).once("store_customers").where(F.col("postal_code") != "")
    )
    customers = customers.withColumns(
        {name: normalize_text(name) for name in ("first_name", "last_name")}
    )
    candidates = customers.withColumn("name", full_name()).where(
        F.col("name").isNotNull()
    )
    pairs = edit_distance_join(
        candidates, "customer_id", "postal_code", "name", max_distance
    )
    return pairs.toDF("customer_id", "other_customer_id", "name_distance")


def link_customer_accounts(
    spark: SparkSession, source: Source, min_phone_digits: int = 7
) -> DataFrame:
    """Assign the same ``person_id`` to accounts linked directly or transitively by a shared email or phone number.

    ``person_id`` is the smallest ``customer_id`` in the connected component. Emails must contain an @ and are
    compared case-insensitively; phone numbers are compared by their digits only.
    """
    store = Store(spark, source)
    customers = store["store_customers"]
    email = normalize_text("email")
    phone = F.regexp_replace("phone", "[^0-9]+", "")
    match_keys = F.array(
        F.when(email.contains("@"), email),
        F.when(F.length(phone) >= min_phone_digits, phone),
    )
    contacts = (
        customers.select("customer_id", F.explode(match_keys).alias("contact"))
        .dropna()
        .distinct()
    )
    # Linking each account to one representative per contact yields the same components as linking every pair.
    edges = with_representative(contacts, "customer_id", "contact", "first").select(
        "customer_id", "first"
    )
    components = connected_components(edges).toDF("customer_id", "person_id")

    accounts = (
        customers.select("customer_id")
        .distinct()
        .join(components, "customer_id", "left")
    )
    accounts = accounts.join(
        spend_per_customer(store.once("invoices")), "customer_id", "left"
    )
    person_id = F.coalesce("person_id", "customer_id").alias("person_id")
    accounts = materialize(accounts.select("customer_id", person_id, "total_revenue"))
    person_totals = accounts.groupBy("person_id").agg(
        F.count("*").alias("account_count"),
        sum_or_zero("total_revenue").cast("double").alias("person_revenue"),
    )
    return lookup_join(accounts, person_totals, "person_id").select(
        "customer_id", "person_id", "account_count", "person_revenue"
    )
