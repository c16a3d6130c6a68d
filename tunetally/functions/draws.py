"""Deterministic pseudorandom values derived from a seed and a key.

Unlike ``rand()``, these values are stable across repartitioning and task retries.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def _hash32(key: Column, seed: int) -> Column:
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def random_fraction(key: Column, seed: int = DEFAULT_SEED) -> Column:
    """Return a uniformly distributed value in [0, 1)."""
    return _hash32(key, seed) / 2**32


def random_integer(
    key: Column, low: int, high: int, seed: int = DEFAULT_SEED
) -> Column:
    """Return a uniformly distributed integer between ``low`` and ``high``, inclusive."""
    return (low + _hash32(key, seed) % (high - low + 1)).cast("int")


def random_choice(
    key: Column, choices: Sequence[str], seed: int = DEFAULT_SEED
) -> Column:
    """Select one of ``choices`` with equal probability."""
    return F.get(
        F.lit(list(choices)),
        F.floor(random_fraction(key, seed) * len(choices)).cast("int"),
    )
