"""Running aggregates over ordered rows that avoid sending all rows of a hot key to one task.

Short sequences use a plain window. Long ones are split into consecutive blocks: one window runs
within each block, and a second, over one summary row per block, aggregates the preceding blocks.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from changewarden.functions.values import coalesce_zero
from changewarden.operators.skew import split_by_size
from changewarden.storage.scratch import materialize

BLOCK_SIZE = 4096
_BLOCK_COLUMN = "_block"
_KEY_COLUMN = "_key"


class _RunningAggregate(NamedTuple):
    """An aggregate over all preceding rows, decomposed for block-wise evaluation."""

    over_rows: Column
    block_summary: Column
    over_summaries: Column
    combine: Callable[[Column, Column], Column]


@dataclass(frozen=True)
class Sequences:
    """One ordered sequence of rows per key. Build it with ``numbered`` or ``ordered``."""

    keys: Sequence[str]
    order: Sequence[str]
    short: DataFrame
    in_blocks: DataFrame | None

    @classmethod
    def numbered(
        cls, df: DataFrame, key: str, sequence_col: str, block_size: int = BLOCK_SIZE
    ) -> "Sequences":
        """Build deduplicated sequences ordered by a 32-bit number. Ties must be exact duplicates.

        Each window partition has at most ``block_size`` rows, or 2**32 / ``block_size`` summaries.
        """
        short_df, long_df = split_by_size(df, key, block_size)
        previous_number = F.lag(sequence_col).over(
            Window.partitionBy(key).orderBy(sequence_col)
        )
        is_duplicate = F.col(sequence_col).eqNullSafe(previous_number)
        short_df = (
            short_df.withColumn("_is_copy", is_duplicate)
            .filter(~F.col("_is_copy"))
            .drop("_is_copy")
        )
        if long_df is not None:
            long_df = long_df.distinct().withColumn(
                _BLOCK_COLUMN, coalesce_zero(F.floor(F.col(sequence_col) / block_size))
            )
        return cls([key], [sequence_col], short_df, long_df)

    @classmethod
    def ordered(
        cls,
        df: DataFrame,
        keys: list[str],
        order_by: list[str],
        block_size: int = BLOCK_SIZE,
    ) -> "Sequences":
        """Build sequences from any ordering without ties. Rows with a null key are dropped.

        Sequences longer than ``block_size`` are split into blocks by range partitioning. The range
        bounds are sampled, so the blocks are materialized to ensure they are never recomputed.
        """
        keyed_df = materialize(
            df.dropna(subset=keys).withColumn(_KEY_COLUMN, F.xxhash64(*keys))
        )
        short_df, long_df = split_by_size(keyed_df, _KEY_COLUMN, block_size)
        if long_df is not None:
            partitioned_df = long_df.drop(_KEY_COLUMN).repartitionByRange(
                *keys, *order_by
            )
            long_df = materialize(
                partitioned_df.withColumn(_BLOCK_COLUMN, F.spark_partition_id())
            )
        return cls(keys, order_by, short_df.drop(_KEY_COLUMN), long_df)

    def with_latest_earlier(self, **values: Column) -> DataFrame:
        """Add a column per keyword holding its expression's last non-null value in preceding rows."""
        sort_key = F.struct(*self.order)
        return self._with_columns(
            {
                name: _RunningAggregate(
                    over_rows=F.last(value, ignorenulls=True),
                    block_summary=F.max_by(value, F.when(value.isNotNull(), sort_key)),
                    over_summaries=F.last(name, ignorenulls=True),
                    combine=F.coalesce,
                )
                for name, value in values.items()
            }
        )

    def with_position(self, name: str) -> DataFrame:
        """Add each row's 1-based position within its sequence."""
        preceding_count = _RunningAggregate(
            over_rows=F.count("*"),
            block_summary=F.count("*"),
            over_summaries=F.sum(name),
            combine=lambda in_block, before_block: in_block
            + coalesce_zero(before_block),
        )
        return self._with_columns({name: preceding_count}).withColumn(
            name, F.col(name) + 1
        )

    def _with_columns(self, aggregates: dict[str, _RunningAggregate]) -> DataFrame:
        row_window = _preceding_rows_window(self.keys, self.order)
        columns = {
            name: agg.over_rows.over(row_window) for name, agg in aggregates.items()
        }
        short_df = self.short.withColumns(columns)
        return (
            short_df
            if self.in_blocks is None
            else short_df.unionByName(self._by_blocks(aggregates))
        )

    def _by_blocks(self, aggregates: dict[str, _RunningAggregate]) -> DataFrame:
        block_keys = [*self.keys, _BLOCK_COLUMN]
        block_window = _preceding_rows_window(self.keys, [_BLOCK_COLUMN])
        row_window = _preceding_rows_window(block_keys, self.order)
        block_prefixes = (
            self.in_blocks.groupBy(*block_keys)
            .agg(*(agg.block_summary.alias(name) for name, agg in aggregates.items()))
            .withColumns(
                {
                    name: agg.over_summaries.over(block_window)
                    for name, agg in aggregates.items()
                }
            )
            .dropna(how="all", subset=list(aggregates))
        )
        columns = {
            name: agg.combine(agg.over_rows.over(row_window), F.col(name))
            for name, agg in aggregates.items()
        }
        return (
            self.in_blocks.join(block_prefixes, block_keys, "left")
            .withColumns(columns)
            .drop(_BLOCK_COLUMN)
        )


def _preceding_rows_window(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
