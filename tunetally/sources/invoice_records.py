"""Parse raw invoice CSV records against the invoice schema and assign rejection reasons to invalid records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tunetally.functions.casts import strict_time
from tunetally.functions.csv_fields import split_record
from tunetally.functions.text import matches
from tunetally.schema import ID, MONEY, SCHEMAS, TIME

INVOICE_COLUMNS = SCHEMAS["invoices"].fieldNames()
HEADER = ",".join(INVOICE_COLUMNS)

# Ordering columns for deduplication: the record with the highest values is the latest for its invoice.
ARRIVAL_ORDER = ["received_at", "record_id"]

# Nullable typed columns, in validation order, mapped to the rejection reason for an unparseable value.
_REJECTION_REASONS = {
    "customer_id": "bad_customer_id",
    "invoice_date": "bad_date",
    "total": "bad_total",
}


def parse_records(records_df: DataFrame) -> DataFrame:
    """Add the nine typed invoice columns, ``unreadable_count`` and ``reason`` to a batch or streaming DataFrame.

    Unparseable values become null, as does the invoice id of a record without exactly nine well-formed fields.
    ``reason`` is the record's first validation failure, or null if it is valid.
    """
    text = F.col("record_text")
    fields = F.col("fields")
    raw_values = {
        name: F.get(fields, position) for position, name in enumerate(INVOICE_COLUMNS)
    }
    parsed_values = {
        field.name: _parse_value(raw_values[field.name], field.dataType)
        for field in SCHEMAS["invoices"]
    }
    has_valid_field_count = F.size(fields) == len(INVOICE_COLUMNS)
    parsed_values["invoice_id"] = F.when(
        has_valid_field_count, parsed_values["invoice_id"]
    )
    typed_df = _with_columns_evaluated_once(
        _with_columns_evaluated_once(records_df, fields=split_record(text)),
        **parsed_values,
    )

    parse_failed = {
        name: (raw_values[name] != "") & F.col(name).isNull()
        for name in _REJECTION_REASONS
    }
    reason = F.coalesce(
        F.when(text.isNull() | (text == ""), "blank"),
        F.when(fields.isNull(), "bad_quoting"),
        F.when(~has_valid_field_count, "field_count"),
        F.when(F.col("invoice_id").isNull(), "bad_invoice_id"),
        *[
            F.when(parse_failed[name], label)
            for name, label in _REJECTION_REASONS.items()
        ],
    )
    unreadable_count = sum(flag.cast("int") for flag in parse_failed.values())
    return typed_df.withColumns(
        {"unreadable_count": unreadable_count, "reason": reason}
    ).drop("fields")


def valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the typed invoice columns and arrival order columns of the valid records."""
    return parsed_df.where(F.col("reason").isNull()).select(
        *INVOICE_COLUMNS, *ARRIVAL_ORDER
    )


def rejected_records(parsed_df: DataFrame) -> DataFrame:
    """Return invalid records with their rejection reason. Header rows are expected, so they are excluded."""
    invalid_df = parsed_df.where(
        F.col("reason").isNotNull() & ~F.col("record_text").eqNullSafe(HEADER)
    )
    return invalid_df.select("record_id", "file_name", "reason", "record_text")


def latest_records(valid_df: DataFrame) -> DataFrame:
    """Return the latest valid record for each invoice, using partial aggregation to reduce the shuffle."""
    latest_record = F.max_by(F.struct(*valid_df.columns), F.struct(*ARRIVAL_ORDER))
    return (
        valid_df.groupBy("invoice_id")
        .agg(latest_record.alias("newest"))
        .select("newest.*")
    )


def _parse_value(text: Column, data_type: DataType) -> Column:
    if data_type == ID:
        return F.when(
            matches(text, "[0-9]{1,18}([.]0)?"),
            F.substring_index(text, ".", 1).try_cast(ID),
        )
    if data_type == MONEY:
        return F.when(
            matches(text, "-?[0-9]{1,16}([.][0-9]{1,2})?"), text.try_cast(MONEY)
        )
    return strict_time(text) if data_type == TIME else F.when(text != "", text)


def _with_columns_evaluated_once(df: DataFrame, **added: Column) -> DataFrame:
    """Add columns through a generator. With a projection, each pushed-down filter would re-evaluate their regexes."""
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*[value.alias(name) for name, value in added.items()]))
        ),
    )
