"""Distributed row numbers and running totals for data too large to sort in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, monotonically_increasing_id

from hearthstat.functions.expressions import array_of
from hearthstat.runtime import prepare_lookup, materialize

# `monotonically_increasing_id` stores the row index in its low bits and the partition id above them.
_ROW_BITS = 33


def with_monotonic_id(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Materialize `df` with an id that increases, with gaps, by `order`, which must have no ties."""
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(sorted_df.withColumn(output_col, monotonically_increasing_id()))


def with_row_number(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a zero-based row number by `order`, which must have no ties.

    Collects one row count per partition to the driver.
    """
    indexed = with_monotonic_id(df, order, output_col)
    partition_id = f"int(shiftright({output_col}, {_ROW_BITS}))"
    partition_sizes = dict(indexed.groupBy(expr(partition_id)).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=0,
    )
    partition_offset = f"{array_of(f'{offset}L' for offset in offsets)}[{partition_id}]"
    return indexed.withColumn(
        output_col, expr(f"{partition_offset} + {output_col} % {2**_ROW_BITS}")
    )


def with_running_total(
    df: DataFrame,
    value: Column,
    group_cols: Sequence[str],
    block_col: str,
    order: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of `value` within each group, ordered by `block_col` and `order`.

    Each window partition holds one block's rows or one group's block totals, so no task has to
    process a whole group.
    """
    block_window = Window.partitionBy(*group_cols, block_col).orderBy(*order)
    block_totals = df.groupBy(*group_cols, block_col).agg(F.sum(value).alias("own"))
    preceding_total = F.sum("own").over(
        Window.partitionBy(*group_cols).orderBy(block_col)
    ) - col("own")
    block_offsets = prepare_lookup(
        block_totals.select(*group_cols, block_col, preceding_total.alias(output_col))
    )
    block_cumsum = F.sum(value).over(
        block_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return df.join(block_offsets, [*group_cols, block_col]).withColumn(
        output_col, col(output_col) + block_cumsum
    )
