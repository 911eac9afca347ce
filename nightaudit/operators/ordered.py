"""Sorting and lag operations for groups that are too large for one task.

A window function processes each group in a single task, which scales poorly with few groups. Instead, rows are range
partitioned into similarly sized blocks. Windows run per block, and one summary row per block carries values forward.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightaudit.sources.scratch import materialize


def skew_aware_sort(df: DataFrame, *order_by: Column) -> DataFrame:
    """Sort with the input partition ID as a tie-breaker, so a skewed sort key is spread across tasks."""
    return (
        df.withColumn("_input", F.spark_partition_id())
        .orderBy(*order_by, "_input")
        .drop("_input")
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Range-partitioned rows for lag operations. Group columns must be non-null and sort keys unique within a group."""

    blocks: DataFrame
    group: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str]
    ) -> OrderedGroups:
        # Range boundaries are sampled and may change on recomputation, so materialize the block IDs before using them.
        partitioned_df = df.repartitionByRange(*group_cols, *order_by).withColumn(
            "_block", F.spark_partition_id()
        )
        return cls(materialize(partitioned_df), group_cols, order_by)

    def with_previous(self, output_col: str, value: Column) -> OrderedGroups:
        """Add a column with the last non-null ``value`` among the preceding rows of the group."""
        block_keys = [*self.group, "_block"]
        values_df = self.blocks.withColumn("_value", value)

        def lag_ignore_nulls(
            partition_by: Sequence[str], order_by: Sequence[str]
        ) -> Column:
            preceding_window = (
                Window.partitionBy(*partition_by)
                .orderBy(*order_by)
                .rowsBetween(Window.unboundedPreceding, -1)
            )
            return F.last("_value", ignorenulls=True).over(preceding_window)

        last_value = F.max_by(
            "_value", F.when(F.isnotnull("_value"), F.struct(*self.order))
        )
        summaries_df = values_df.groupBy(*block_keys).agg(last_value.alias("_value"))
        carry_forward_df = summaries_df.select(
            *block_keys, lag_ignore_nulls(self.group, ["_block"]).alias("_carried")
        )
        joined_df = values_df.withColumn(
            "_nearby", lag_ignore_nulls(block_keys, self.order)
        ).join(carry_forward_df, block_keys)
        filled_df = joined_df.withColumn(output_col, F.coalesce("_nearby", "_carried"))
        return replace(self, blocks=filled_df.drop("_value", "_nearby", "_carried"))

    def rows(self) -> DataFrame:
        return self.blocks.drop("_block")
