"""Casts from strings that return null for invalid values, regardless of the session's ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType

from tunetally.functions.text import matches
from tunetally.schema import TIME

_TIMESTAMP_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def lenient_cast(value: Column, data_type: DataType) -> Column:
    """Cast to ``data_type``. Integer types accept float strings, since many tools export nullable IDs that way."""
    if isinstance(data_type, IntegralType):
        integer_part = F.regexp_extract(
            value.cast("string"), r"\A\s*([+-]?[0-9]+)[.][0-9]*\s*\z", 1
        )
        return F.coalesce(value.try_cast(data_type), integer_part.try_cast(data_type))
    return value.try_cast(data_type)


def strict_time(text: Column) -> Column:
    """Parse a valid timestamp formatted exactly as ``yyyy-MM-dd HH:mm:ss``; return null otherwise."""
    return F.when(matches(text, _TIMESTAMP_PATTERN), text.try_cast(TIME))
