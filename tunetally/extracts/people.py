"""Customer extracts. Unless documented otherwise, each returns one row per source row, preserving duplicates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetally.functions.draws import random_fraction
from tunetally.functions.labels import AGE_GROUPS, range_label
from tunetally.functions.text import full_name, null_if_empty, fill_unknown
from tunetally.operators.cleaning import STORE_RULES, clean_table
from tunetally.operators.ranking import balanced_sort
from tunetally.reports.customers import synthetic_age
from tunetally.sources.store import Source, Store


def customer_contacts(spark: SparkSession, source: Source) -> DataFrame:
    """Return customer contact details, excluding address and company. Duplicates are preserved."""
    return _read_customers(spark, source).select(
        "customer_id", "first_name", "last_name", "email", "phone"
    )


def clean_contacts(spark: SparkSession, source: Source) -> DataFrame:
    """Apply the store's cleaning rules to the contacts, skipping those for the absent company and country columns."""
    return clean_table(customer_contacts(spark, source))


def distinct_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Drop duplicate rows from the customer table without any other cleaning."""
    return _read_customers(spark, source).distinct()


def mailing_list(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's email and country, filling missing values with Unknown. Duplicates are preserved."""
    return _read_customers(spark, source).select(
        "customer_id", fill_unknown("email"), fill_unknown("country")
    )


def customer_companies(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's company, filling missing values with the placeholder from the cleaning rules."""
    company = F.coalesce(
        null_if_empty("company"), STORE_RULES.stand_in_company(["customer_id"])
    )
    return _read_customers(spark, source).select(
        "customer_id", company.alias("company")
    )


def account_kinds(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each account as private or business."""
    account_kind = F.when(null_if_empty("company").isNull(), "private").otherwise(
        "business"
    )
    return _read_customers(spark, source).select(
        "customer_id", account_kind.alias("account_kind")
    )


def customer_ages(spark: SparkSession, source: Source) -> DataFrame:
    """Return the synthetic age that the age report assigns to each customer."""
    return _read_customers(spark, source).select(
        "customer_id", synthetic_age().alias("age")
    )


def customer_age_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's synthetic age and age group."""
    return customer_ages(spark, source).withColumn(
        "age_group", range_label(F.col("age"), AGE_GROUPS)
    )


def customer_draws(spark: SparkSession, source: Source, seed: int = 2) -> DataFrame:
    """Return a reproducible uniform random value per customer, for assigning treatment and control groups."""
    return _read_customers(spark, source).select(
        "customer_id", random_fraction(F.col("customer_id"), seed).alias("draw")
    )


def customer_display_names(spark: SparkSession, source: Source) -> DataFrame:
    """Return first and last names in title case."""
    name_cols = [
        F.initcap(col_name).alias(col_name) for col_name in ("first_name", "last_name")
    ]
    return _read_customers(spark, source).select("customer_id", *name_cols)


def customer_full_names(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's full name as shown in reports, or null if the first or last name is missing."""
    return _read_customers(spark, source).select(
        "customer_id", full_name().alias("customer_name")
    )


def customer_directory(spark: SparkSession, source: Source) -> DataFrame:
    """Return all customers sorted by country and city."""
    customers_df = _read_customers(spark, source).select(
        "country", "city", "customer_id", "first_name", "last_name"
    )
    return balanced_sort(customers_df, ["country", "city", "customer_id"])


def customers_per_city(spark: SparkSession, source: Source) -> DataFrame:
    """Count customer rows per country and city."""
    return (
        _read_customers(spark, source)
        .groupBy("country", "city")
        .agg(F.count("*").alias("customer_count"))
    )


def _read_customers(spark: SparkSession, source: Source) -> DataFrame:
    return Store(spark, source)["store_customers"]
