"""Running totals and lag/lead over window partitions that are too large for a single task.

A window function processes each group, or the whole table if ungrouped, in one task. This module range-partitions
large groups into blocks, applies the window within each block, and uses a small table to carry values across blocks.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tunetally.operators.skew import HotKeys
from tunetally.scratch import materialize
from tunetally.session import shuffle_partitions

_GROUP = "_group"
_BLOCK = "_block"
_IS_PARTITIONED = "_is_cut"
_CARRY_IN = "_carried"


@dataclass(frozen=True)
class Ordered:
    """Builder for window operations. Create it with :meth:`by`, chain operations and finish with :meth:`rows`."""

    blocks: DataFrame
    order: Sequence[str]
    needs_dealing: bool = False

    @classmethod
    def by(
        cls,
        df: DataFrame,
        order_cols: Sequence[str],
        within: str | None = None,
        *,
        skew_of: DataFrame | None = None
    ) -> "Ordered":
        """Order the whole table, or each ``within`` group, by columns that uniquely identify its rows.

        The order is ascending with nulls first. When grouping, only hot keys are split into blocks. They are detected
        by sampling ``skew_of``, which defaults to ``df``.
        """
        if within is None:
            return cls(
                _partition_into_blocks(df.withColumn(_GROUP, F.lit(0)), order_cols),
                order_cols,
                needs_dealing=True,
            )
        hot_keys = HotKeys(df if skew_of is None else skew_of, within)
        grouped = df.withColumn(_GROUP, F.col(within))
        unsplit = grouped.withColumns(
            {_BLOCK: F.hash(_GROUP), _IS_PARTITIONED: F.lit(False)}
        )
        if not hot_keys.values:
            return cls(unsplit, order_cols)
        is_hot = hot_keys.include(within)
        return cls(
            unsplit.where(~is_hot).unionByName(
                _partition_into_blocks(grouped.where(is_hot), order_cols)
            ),
            order_cols,
            needs_dealing=True,
        )

    def running(self, **amounts: Column) -> "Ordered":
        """Add a running total, including the current row, for each keyword argument. Nulls count as 0."""
        amounts = {
            name: F.coalesce(amount, F.lit(0)) for name, amount in amounts.items()
        }
        preceding_blocks = self._across_blocks().rowsBetween(
            Window.unboundedPreceding, -1
        )
        running_window = self._inside_block().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return self._step(
            summary=[F.sum(amount).alias(name) for name, amount in amounts.items()],
            carried=F.struct(
                *[F.sum(name).over(preceding_blocks).alias(name) for name in amounts]
            ),
            added={
                name: F.sum(amount).over(running_window)
                + F.coalesce(F.col(_CARRY_IN)[name], F.lit(0))
                for name, amount in amounts.items()
            },
        )

    def previous(self, output_col: str, *columns: str) -> "Ordered":
        """Add the struct ``output_col`` with ``columns`` from the previous row, or null for the first row."""
        return self._neighbour(output_col, F.struct(*columns), F.lag, F.max_by)

    def following(self, output_col: str, *columns: str) -> "Ordered":
        """Add the struct ``output_col`` with ``columns`` from the next row, or null for the last row."""
        return self._neighbour(output_col, F.struct(*columns), F.lead, F.min_by)

    def where(self, condition: Column) -> "Ordered":
        """Filter rows by ``condition``. Subsequent operations apply only to the remaining rows."""
        return replace(self, blocks=self.blocks.where(condition))

    def rows(self) -> DataFrame:
        """Return the DataFrame with the added columns, dropping the internal ones."""
        return self.blocks.drop(_GROUP, _BLOCK, _IS_PARTITIONED)

    def _neighbour(
        self,
        output_col: str,
        value: Column,
        offset_fn: Callable[..., Column],
        boundary_fn: Callable[..., Column],
    ) -> "Ordered":
        return self._step(
            summary=[boundary_fn(value, F.struct(*self.order)).alias("edge")],
            carried=offset_fn("edge").over(self._across_blocks()),
            added={
                output_col: F.coalesce(
                    offset_fn(value).over(self._inside_block()), F.col(_CARRY_IN)
                )
            },
        )

    def _step(
        self, summary: list[Column], carried: Column, added: dict[str, Column]
    ) -> "Ordered":
        """Aggregate each block, derive the carry-in values from those aggregates, and add the output columns."""
        summaries = (
            self.blocks.where(_IS_PARTITIONED).groupBy(_GROUP, _BLOCK).agg(*summary)
        )
        carry_ins = summaries.select(_GROUP, _BLOCK, carried).toDF(
            "_to_group", "_to_block", _CARRY_IN
        )
        join_condition = F.col(_GROUP).eqNullSafe(F.col("_to_group")) & (
            F.col(_BLOCK) == F.col("_to_block")
        )
        # Safe to broadcast: at most one row per shuffle partition plus one per hot key, regardless of input size.
        blocks = self.blocks.join(F.broadcast(carry_ins), join_condition, "left").drop(
            "_to_group", "_to_block"
        )
        if self.needs_dealing:
            # Assign one block per task. The window's hash partitioning would give some tasks several blocks.
            blocks = blocks.repartitionById(
                shuffle_partitions(blocks.sparkSession), _BLOCK
            )
        return Ordered(blocks.withColumns(added).drop(_CARRY_IN), self.order)

    def _inside_block(self) -> WindowSpec:
        return Window.partitionBy(_GROUP, _BLOCK).orderBy(*self.order)

    @staticmethod
    def _across_blocks() -> WindowSpec:
        return Window.partitionBy(_GROUP).orderBy(_BLOCK)


def _partition_into_blocks(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    # Range boundaries are sampled, so materialize the blocks to keep them consistent across reads.
    blocks = df.repartitionByRange(_GROUP, *order_cols).withColumn(
        _BLOCK, F.spark_partition_id()
    )
    return materialize(blocks).withColumn(_IS_PARTITIONED, F.lit(True))
