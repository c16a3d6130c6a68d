"""Strict RFC 4180 parsing of a single CSV record.

``from_csv`` silently repairs stray and unclosed quotes, so it cannot distinguish malformed records from valid ones.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tunetally.functions.text import matches

# Possessive quantifiers keep matching linear and avoid stack overflows on very long fields.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+)'


def split_record(record: Column) -> Column:
    """Split a record into unquoted fields. Return null unless the input is exactly one well-formed record."""
    is_plain = ~(record.contains('"') | record.contains("\n") | record.contains("\r"))
    is_well_formed = matches(record, f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+")
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(is_plain, F.split(record, ",")).when(
        is_well_formed, F.transform(raw_fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)
