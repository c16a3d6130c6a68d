"""Hot key detection and salting for skewed data."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunetally.session import shuffle_partitions

SALT = "_salt"

_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 10
# Keys beyond this limit each hold under 0.1% of the rows. Leaving them unsalted does not affect the result.
_MAX_HOT_KEYS = 1000


class KeySample:
    """A sample of a table's key columns, used to lazily detect the hot values of all columns in a single pass."""

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        self._rows, self._keys = df, keys
        self.partitions = shuffle_partitions(df.sparkSession)

    @cached_property
    def hot_values(self) -> dict[str, list]:
        """The hot values of each key column, most frequent first."""

        def build_key_struct(key: str) -> Column:
            values = [
                F.when(F.lit(name == key), F.col(name)).alias(name)
                for name in self._keys
            ]
            return F.struct(F.lit(key).alias("_key"), *values)

        structs = list(map(build_key_struct, self._keys))
        sample = self._rows.select(*self._keys).sample(_SAMPLE_FRACTION, seed=0)
        counts = (
            sample.select(F.inline(F.array(structs)))
            .groupBy("_key", *self._keys)
            .agg(F.count("*").alias("_uses"))
        )
        skew_threshold = counts.agg(
            F.sum("_uses") / len(self._keys) / self.partitions / 2
        ).scalar()
        hot_counts = counts.where(
            F.col("_uses") > F.greatest(skew_threshold, F.lit(_MIN_SAMPLED_ROWS))
        )
        hot_rows = hot_counts.orderBy(F.desc("_uses")).take(
            _MAX_HOT_KEYS * len(self._keys)
        )
        return {
            key: [row[key] for row in hot_rows if row["_key"] == key]
            for key in self._keys
        }


class HotKeys:
    """The values of a column that would each fill more than half a shuffle partition, possibly including null.

    Hot keys are estimated lazily from a sample. An inaccurate estimate affects performance, never correctness.
    """

    def __init__(self, data: DataFrame | KeySample, key: str):
        self._sample = data if isinstance(data, KeySample) else KeySample(data, [key])
        self._key, self._partitions = key, self._sample.partitions

    @property
    def values(self) -> list:
        """The hot values, most frequent first."""
        return self._sample.hot_values[self._key]

    def include(self, key: str) -> Column:
        """Return a boolean column, never null, that is true where column ``key`` holds a hot value."""
        is_hot = F.col(key).isin([value for value in self.values if value is not None])
        return F.when(F.col(key).isNull(), None in self.values).otherwise(is_hot)

    def spread(self, df: DataFrame, key: str) -> DataFrame:
        """Add a salt column that distributes rows with hot keys across all partitions.

        The salt is derived from the input partition id, so even identical rows can be split across partitions,
        and a retried task assigns the same salt.
        """
        return df.withColumn(
            SALT,
            F.when(
                self.include(key), F.spark_partition_id() % self._partitions
            ).otherwise(0),
        )

    def replicate(self, df: DataFrame, key: str) -> DataFrame:
        """Replicate rows with hot keys once for each salt value that :meth:`spread` can assign."""
        max_salt = F.when(self.include(key), self._partitions - 1).otherwise(0)
        return df.withColumn(SALT, F.explode(F.sequence(F.lit(0), max_salt)))
