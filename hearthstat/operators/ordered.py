"""Ordered operators within groups: differences, ranks, cumulative sums and forward fill.

A window function processes a whole group in one task. When a group is too large for that, the rows
are split into range partitions of roughly equal size. Each partition is scanned independently, and
one summary row per partition carries the state over to the next.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hearthstat.functions.expressions import all_not_null, with_columns, alias_columns
from hearthstat.runtime import (
    groups_fit_in_task,
    prepare_lookup,
    materialize,
    shuffle_partitions,
)

# Spark stores a row's index within its partition in the lower 33 bits of this id.
_ROW_INDEX_IN_PARTITION = (
    "monotonically_increasing_id() - shiftleft(bigint(spark_partition_id()), 33)"
)


def _over_clause(by: Sequence[str], order: str, frame: str = "") -> str:
    partition = f"PARTITION BY {', '.join(by)}" if by else ""
    return f"OVER ({partition} ORDER BY {order} {frame})"


def _over_preceding_rows(by: Sequence[str], order: str) -> str:
    return _over_clause(by, order, "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING")


def _assign_range_partitions(df: DataFrame, by: Sequence[str], order: str) -> DataFrame:
    """Range-partition rows and add the partition id as `_range`, materialized to keep it stable."""
    partitioned = df.repartitionByRange(shuffle_partitions(df.sparkSession), *by, order)
    return materialize(with_columns(partitioned, _range="spark_partition_id()"))


def first_difference(
    df: DataFrame, entity_keys: Sequence[str], order: str, columns: Sequence[str]
) -> DataFrame:
    """Add `d_<column>`: the difference from the entity's previous row, regardless of time gaps.

    Intended for panels with one row per entity and period.
    """
    window = _over_clause(entity_keys, order)
    return with_columns(
        df, **{f"d_{name}": f"{name} - lag({name}) {window}" for name in columns}
    )


def exclusive_cumulative_sum(
    df: DataFrame,
    by: Sequence[str],
    order: str,
    value: str,
    output_column: str,
    groups_fit: bool,
) -> DataFrame:
    """Add `output_column`: the sum of `value` over the group's preceding rows.

    Keys must not be null. The order of rows that tie on `order` is nondeterministic.
    """
    if groups_fit:
        return with_columns(
            df,
            **{
                output_column: f"coalesce(sum({value}) {_over_preceding_rows(by, order)}, 0)"
            },
        )
    partitioned = _assign_range_partitions(df, by, order)
    keys = [*by, "_range"]
    range_sums = partitioned.groupBy(*keys).agg(*alias_columns(_sum=f"sum({value})"))
    offsets = range_sums.select(
        *keys,
        *alias_columns(_carried=f"sum(_sum) {_over_preceding_rows(by, '_range')}"),
    )
    local_sum = f"sum({value}) {_over_preceding_rows(keys, order)}"
    joined = partitioned.join(
        prepare_lookup(offsets.filter("_carried IS NOT NULL")), keys, "left"
    )
    summed = with_columns(
        joined, **{output_column: f"coalesce({local_sum}, 0) + coalesce(_carried, 0)"}
    )
    return summed.drop("_range", "_carried")


def rank_weighted_sums(
    df: DataFrame, by: Sequence[str], order: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Compute the row count `n` and each column's `_sum`, `_min`, `_max` and `_spread` per group.

    The spread is the sum of (2i - n - 1) * value over the ranks i in `order`: the numerator of
    Gini and concentration coefficients. No value may be null, and rows that tie on `order` must
    be equal in `value_columns`.

    Rows are shuffled once, into sorted range partitions. The source partition id breaks ties, so
    neither a skewed group nor a frequent value ends up in a single partition. Each partition is
    aggregated locally and needs only the row counts of the others to offset its ranks.
    """
    partitioned = with_columns(df, _source="spark_partition_id()").repartitionByRange(
        *by, *order, "_source"
    )
    ranked = with_columns(
        partitioned.drop("_source").sortWithinPartitions(*by, *order),
        _range="spark_partition_id()",
        _rank=_ROW_INDEX_IN_PARTITION,
    )
    range_aggs = {"_rows": "count(*)"}
    group_aggs = {"n": "sum(_rows)"}
    for name in value_columns:
        for stat in ("sum", "min", "max"):
            range_aggs[f"{name}_{stat}"] = f"{stat}({name})"
            group_aggs[f"{name}_{stat}"] = f"{stat}({name}_{stat})"
        range_aggs[f"{name}_spread"] = f"2 * count(*) * covar_pop({name}, _rank)"
        group_aggs[f"{name}_spread"] = (
            f"sum({name}_spread + {name}_sum * (_before - _after))"
        )
    range_stats = with_columns(
        ranked.groupBy(*by, "_range").agg(*alias_columns(**range_aggs)),
        _before=f"coalesce(sum(_rows) {_over_preceding_rows(by, '_range')}, 0D)",
        _after=f"coalesce(sum(_rows) {_over_preceding_rows(by, '_range DESC')}, 0D)",
    )
    return range_stats.groupBy(*by).agg(*alias_columns(**group_aggs))


def forward_fill(
    df: DataFrame,
    column: str,
    levels: Sequence[Sequence[str]],
    order: str = "row_id",
    filled_by: str = "filled_by",
) -> DataFrame:
    """Fill nulls with the group's last preceding non-null value, in one pass per grouping level.

    Each pass sees the values filled by earlier passes. A row with a null key neither supplies nor
    receives a value in that pass. `filled_by` is 0 for an original value, the pass number for a
    filled value, and null otherwise. `order` must be unique within a group.
    """
    common_keys = [key for key in levels[0] if all(key in level for level in levels)]
    groups_fit = groups_fit_in_task(df, common_keys)
    # Every level includes the common keys, so all passes can reuse one hash or range partitioning.
    if not groups_fit:
        df = _assign_range_partitions(df, common_keys, order)
    elif common_keys:
        df = df.repartition(*common_keys)
    df = with_columns(df, **{filled_by: f"if({column} IS NULL, NULL, 0)"})
    for pass_number, by in enumerate(levels, start=1):
        if groups_fit:
            df = with_columns(
                df, _earlier=f"last({column}, true) {_over_preceding_rows(by, order)}"
            )
        else:
            df = _last_value_across_ranges(
                materialize(df) if pass_number > 1 else df, column, by, order
            )
        should_fill = f"{column} IS NULL AND {all_not_null([*by, '_earlier'])}"
        updates = {column: "_earlier", filled_by: pass_number}
        df = with_columns(
            df,
            **{
                name: f"if({should_fill}, {value}, {name})"
                for name, value in updates.items()
            },
        )
    return df.drop("_earlier", "_range")


def _last_value_across_ranges(
    partitioned: DataFrame, column: str, by: Sequence[str], order: str
) -> DataFrame:
    keys = [*by, "_range"]
    last_values = partitioned.groupBy(*keys).agg(
        *alias_columns(
            _last=f"max_by({column}, {order}) FILTER (WHERE {column} IS NOT NULL)"
        )
    )
    carryover_expr = f"last(_last, true) {_over_preceding_rows(by, '_range')}"
    carryover = last_values.select(
        *keys, *alias_columns(_carried=carryover_expr)
    ).filter("_carried IS NOT NULL")
    local_last = f"last({column}, true) {_over_preceding_rows(keys, order)}"
    joined = partitioned.join(prepare_lookup(carryover), keys, "left")
    return with_columns(joined, _earlier=f"coalesce({local_last}, _carried)").drop(
        "_carried"
    )
