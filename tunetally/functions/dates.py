"""Calendar periods for timezone-naive timestamps. Values are cast to dates, so the session time zone has no effect."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncate_to_day(timestamp_column: str) -> Column:
    """Truncate a timestamp to its date."""
    return F.col(timestamp_column).cast("date")


def truncate_to_week(timestamp_column: str) -> Column:
    """Truncate a timestamp to the Monday of its week."""
    return F.trunc(truncate_to_day(timestamp_column), "week")


def truncate_to_month(timestamp_column: str) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return F.trunc(truncate_to_day(timestamp_column), "month")


def month_index(date: Column | str) -> Column:
    """Return a sequential index that increases by one each calendar month."""
    return F.year(date) * 12 + F.month(date) - 1
