"""Expressions for binning numeric measures into labeled bands."""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# The store's age groups, with inclusive bounds.
AGE_GROUPS = ((18, 25), (26, 35), (36, 45), (46, 55), (56, 70))


@dataclass(frozen=True)
class SpendBands:
    """Minimum spend thresholds for the Medium and High customer segments."""

    medium: int | Decimal = 20
    high: int | Decimal = 40

    def __post_init__(self):
        if self.medium > self.high:
            raise ValueError("The Medium segment cannot start above the High segment")

    def segment(self, spend: Column) -> Column:
        """Classify spend as Low, Medium or High. Null fails both comparisons and falls through to High."""
        return (
            F.when(spend < self.medium, "Low")
            .when(spend < self.high, "Medium")
            .otherwise("High")
        )


DEFAULT_SPEND_BANDS = SpendBands()


def range_label(value: Column, ranges: Sequence[tuple[int, int]]) -> Column:
    """Return a ``low-high`` label for the first inclusive range containing the value, or null if none does."""
    return F.coalesce(
        *[F.when(value.between(low, high), f"{low}-{high}") for low, high in ranges]
    )
