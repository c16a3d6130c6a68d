"""String expressions and column name helpers."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

UNKNOWN = "Unknown"


def quote_identifier(name: str) -> str:
    """Quote a name as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots, spaces or backticks."""
    return F.col(quote_identifier(name))


def to_snake_case(name: str) -> str:
    """Convert a name to snake case, e.g. ``BillingPostalCode`` to ``billing_postal_code``."""
    return re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", name).lower()


def null_if_empty(name: str) -> Column:
    """Replace empty strings with null, so Parquet and CSV inputs produce the same report."""
    return F.nullif(column(name), F.lit("")).alias(name)


def empty_strings_to_null(schema: StructType) -> list[Column]:
    """Return all columns in the schema, with empty strings replaced by null."""
    return [
        (
            null_if_empty(field.name)
            if field.dataType == StringType()
            else column(field.name)
        )
        for field in schema
    ]


def fill_unknown(name: str) -> Column:
    """Replace nulls and empty strings with ``Unknown``."""
    return F.coalesce(null_if_empty(name), F.lit(UNKNOWN)).alias(name)


def full_name() -> Column:
    """Concatenate ``first_name`` and ``last_name`` with a space. Return null if either is null or empty."""
    return F.concat(null_if_empty("first_name"), F.lit(" "), null_if_empty("last_name"))


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase text for comparing user-entered values."""
    return F.lower(F.trim(text))


def matches(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches a regex. Unlike ``$``, this does not allow a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")
