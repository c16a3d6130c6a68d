"""The store's data cleaning rules, applicable to any table."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tunetally.functions.draws import random_choice
from tunetally.functions.money import sum_or_zero
from tunetally.functions.text import UNKNOWN, column, empty_strings_to_null
from tunetally.operators.duplicates import count_duplicates

# Fictional company names used to fill missing values.
PLACEHOLDER_COMPANIES = (
    "Alderquay Freight",
    "Brindlemere Mills",
    "Corvenna Optics",
    "Duskwater Press",
    "Elmharrow Foods",
    "Fenwhistle Labs",
    "Gravenholt Tools",
    "Hollowmint Studio",
)


@dataclass(frozen=True)
class CleaningRules:
    """The columns each rule applies to. A rule is skipped if the table has no column with that exact name."""

    company: str = "company"
    unknown_if_missing: tuple[str, ...] = ("email", "country")
    title_case: tuple[str, ...] = ("first_name", "last_name")
    order_by: str = "last_name"
    customer_id: str = "customer_id"
    stand_in_companies: tuple[str, ...] = PLACEHOLDER_COMPANIES
    seed: int = 1

    def stand_in_company(self, column_names: Sequence[str]) -> Column:
        """Pick a deterministic placeholder company, keyed on the customer id or, if it is missing, the whole row."""
        key = F.concat_ws("|", *[column(name).cast("string") for name in column_names])
        if self.customer_id in column_names:
            key = F.coalesce(column(self.customer_id).cast("string"), key)
        return random_choice(key, self.stand_in_companies, self.seed)


STORE_RULES = CleaningRules()
PASCAL_CASE_RULES = CleaningRules(
    "Company", ("Email", "Country"), ("FirstName", "LastName"), "LastName", "CustomerId"
)


def clean_table(
    df: DataFrame,
    rules: CleaningRules = STORE_RULES,
    observation: Observation | None = None,
    *,
    reread: bool = False
) -> DataFrame:
    """Deduplicate rows, fill missing values, title-case names and sort, in that order.

    Empty strings count as missing. Rows that differ only in the case of a name are both kept. If given,
    ``observation`` collects ``rows_read``, ``rows_written``, ``values_filled`` and ``names_changed`` in the same pass
    that computes the result. With ``reread``, a table that needs no sort is scanned up to three times, and only its
    likely duplicates are shuffled.
    """
    column_names = df.columns
    if reread and rules.order_by not in column_names:
        deduplicated = count_duplicates(
            df.select(empty_strings_to_null(df.schema)), "_copies"
        )
    else:
        deduplicated = df.groupBy(empty_strings_to_null(df.schema)).agg(
            F.count("*").alias("_copies")
        )

    fill_values = {
        name: F.lit(UNKNOWN)
        for name in rules.unknown_if_missing
        if name in column_names
    }
    if rules.company in column_names:
        fill_values[rules.company] = rules.stand_in_company(column_names)
    title_cased = {
        name: F.initcap(column(name))
        for name in rules.title_case
        if name in column_names
    }
    replacements = {
        name: F.coalesce(column(name), fill) for name, fill in fill_values.items()
    } | title_cased

    cleaned = deduplicated.select(
        *[replacements.get(name, column(name)).alias(name) for name in column_names],
        "_copies",
        _count_true([column(name).isNull() for name in fill_values]).alias("_filled"),
        _count_true(
            [column(name) != value for name, value in title_cased.items()]
        ).alias("_recased"),
    )
    if rules.order_by in column_names:
        # Break ties on the other columns so that a very common name can span several partitions.
        cleaned = cleaned.orderBy(column(rules.order_by), *map(column, column_names))
    if observation is not None:
        cleaned = cleaned.observe(
            observation,
            sum_or_zero("_copies").alias("rows_read"),
            F.count("*").alias("rows_written"),
            sum_or_zero("_filled").alias("values_filled"),
            sum_or_zero("_recased").alias("names_changed"),
        )
    return cleaned.drop("_copies", "_filled", "_recased")


def _count_true(conditions: list[Column]) -> Column:
    return sum(
        (F.when(condition, 1).otherwise(0) for condition in conditions), F.lit(0)
    )
