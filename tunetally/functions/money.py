"""Exact arithmetic for monetary amounts.

Amounts remain decimals in all sums, comparisons and sorts, so results do not depend on row order.
They are cast to double only in the final step of a report.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_revenue() -> Column:
    """Return an invoice line's revenue, or null if its price or quantity is null."""
    return F.col("unit_price") * F.col("quantity")


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0))


def or_zero(name: str) -> Column:
    """Replace nulls in the column with 0."""
    return F.coalesce(F.col(name), F.lit(0)).alias(name)


def reported(name: str) -> Column:
    """Cast a decimal amount to double for reporting."""
    return F.col(name).cast("double").alias(name)


def to_double_or_zero(name: str) -> Column:
    """Cast a decimal amount to double for reporting, replacing nulls with 0."""
    return or_zero(name).cast("double").alias(name)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as an unrounded double, or null if ``denominator`` is 0."""
    return F.try_divide(_cast(numerator, "double"), _cast(denominator, "double"))


def rounded_ratio(amount: Column | str, count: Column | str) -> Column:
    """Return ``amount / count`` rounded half away from zero to two decimal places, with no floating-point error."""
    return F.round(_cast(amount, "decimal(28,2)") / _cast(count, "decimal(19,0)"), 2)


def _cast(value: Column | str, data_type: str) -> Column:
    return (F.col(value) if isinstance(value, str) else value).cast(data_type)
