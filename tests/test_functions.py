"""Test column expressions on boundary values and malformed input."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.helpers import settings
from tunetally.functions.casts import lenient_cast, strict_time
from tunetally.functions.csv_fields import split_record
from tunetally.functions.labels import AGE_GROUPS, SpendBands, range_label
from tunetally.functions.money import rounded_ratio
from tunetally.schema import ID, MONEY


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(request, spark):
    """Return a helper that checks an expression against ``{input: expected}`` cases, with ANSI mode on and off."""

    def check_cases(expression, cases: dict) -> None:
        with settings(spark, {"spark.sql.ansi.enabled": request.param}):
            results = (
                spark.range(1)
                .select([expression(F.lit(value)) for value in cases])
                .first()
            )
        assert dict(zip(cases, results)) == cases

    return check_cases


def test_lenient_cast_parses_ids_and_amounts_or_returns_null(check):
    ids = {
        "731.0": 731,
        " -7 ": -7,
        "9223372036854775807.0": 2**63 - 1,
        "9223372036854775808": None,
        "1e3": None,
    }
    check(lambda text: lenient_cast(text, ID), ids)
    check(
        lambda text: lenient_cast(text, MONEY),
        {"2.5": Decimal("2.50"), "NaN": None, "1,50": None, "9" * 17: None},
    )


def test_strict_time_requires_valid_timestamp_in_exact_format(check):
    invalid = [
        "2025-02-29 00:00:00",
        "2024-02-29T00:00:00",
        "2024-02-29 23:59:60",
        "2024-02-29 00:00:00\n",
        "2024",
    ]
    check(
        strict_time,
        {
            "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
            **dict.fromkeys(invalid),
        },
    )


def test_split_record_accepts_only_well_formed_csv(check):
    well_formed = {
        "a,,": ["a", "", ""],
        '"a,""b""",""': ['a,"b"', ""],
        '"\r\n", b\\': ["\r\n", " b\\"],
    }
    check(
        split_record,
        {**well_formed, **dict.fromkeys(['a"b', '"a', '"a"b', ' "a"', "a\nb"])},
    )


def test_half_cents_round_away_from_zero(check):
    cases = {"0.05": "0.03", "-0.05": "-0.03", "2.01": "1.01", "0.04": "0.02"}
    check(
        lambda amount: rounded_ratio(amount, F.lit(2)),
        {Decimal(a): Decimal(b) for a, b in cases.items()},
    )


def test_segments_include_lower_bound_and_age_groups_include_both_bounds(check):
    check(
        SpendBands().segment,
        {-1: "Low", Decimal("19.99"): "Low", 20: "Medium", 40: "High", None: "High"},
    )
    check(
        lambda age: range_label(age, AGE_GROUPS),
        {17: None, 18: "18-25", 25: "18-25", 70: "56-70", 71: None},
    )


def test_spend_bands_reject_descending_thresholds():
    with pytest.raises(ValueError, match="cannot start above"):
        SpendBands(medium=50, high=40)
