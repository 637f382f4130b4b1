"""Deterministic joins, unions and deduplication with no fan-out or dependence on file order."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from hearthstat.functions.expressions import (
    Expression,
    Scalar,
    array_of,
    with_columns,
    literal,
    alias_columns,
)
from hearthstat.operators.skew import (
    order_keys_ids_first,
    join_lookup,
    join_many_to_one,
)
from hearthstat.runtime import prepare_lookup, fits_broadcast_limit


def _non_key_columns(df: DataFrame, keys: Sequence[str]) -> list[str]:
    return [name for name in df.columns if name not in keys]


def _aggregate_by_keys(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Expression]
) -> DataFrame:
    aggregated_df = df.groupBy(*order_keys_ids_first(keys)).agg(
        *alias_columns(**aggregates)
    )
    return aggregated_df.select(*keys, *(f"`{name}`" for name in aggregates))


def union_by_name(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with nulls."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)


def keep_first(
    df: DataFrame, keys: Sequence[str], order: str = "row_id", **aggregates: Expression
) -> DataFrame:
    """Deduplicate by key, keeping the row with the lowest `order` plus any per-key `aggregates`.

    `order` must not be null, and rows that tie on it must be exact duplicates. Partial aggregation
    runs before the shuffle, so heavily repeated keys do not cause skew.
    """
    first_exprs = {
        name: f"min_by(`{name}`, {order})" for name in _non_key_columns(df, keys)
    }
    return _aggregate_by_keys(df, keys, dict(**first_exprs, **aggregates))


def drop_non_unique_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep only the rows whose key occurs exactly once."""
    value_exprs = {name: f"any_value(`{name}`)" for name in _non_key_columns(df, keys)}
    counts_df = df.groupBy(*keys).agg(*alias_columns(**value_exprs, _rows="count(*)"))
    return counts_df.filter("_rows = 1").select(df.columns)


def lookup_first(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], order: str = "row_id"
) -> DataFrame:
    """Left join each row to its first match by `order`. Null join keys never match.

    As in `join_lookup`, `lookup_df` must have no more rows than its source files.
    """
    return join_lookup(df, keep_first(lookup_df, on, order).drop(order), on)


def join_modules(tables: Sequence[DataFrame], on: Sequence[str]) -> DataFrame:
    """Full outer join tables that have one row per key and share only the join keys.

    Uses a union and an aggregation to shuffle once; chained outer joins shuffle at every join.
    """
    union_df = union_by_name(tables)
    merge_exprs = {
        name: f"any_value(`{name}`, true)" for name in _non_key_columns(union_df, on)
    }
    return _aggregate_by_keys(union_df, on, merge_exprs)


def join_group_stats(
    df: DataFrame, stats_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Left join statistics with one row per group onto the rows of `df`.

    Rows with a null key match no group and get nulls. If `by` is empty, `stats_df` must have a
    single row, whose values are added as constants. If there are too many groups to broadcast,
    hot keys are salted.
    """
    return join_prepared_stats(df, prepare_lookup(stats_df), by)


def join_prepared_stats(
    df: DataFrame, stats_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Join like `join_group_stats`, for statistics already passed through `prepare_lookup`."""
    if by:
        return join_lookup(df, stats_df, by)
    return df.withColumns(
        {name: stats_df.select(name).scalar() for name in stats_df.columns}
    )


def lookup_at_levels(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    levels: Mapping[Scalar, str],
    values: Sequence[str],
    level_columns: tuple[str, str],
) -> DataFrame:
    """Join each row to a lookup table at several levels, such as county, district and nation.

    `level_columns` names the lookup's level column and the column identifying a cell within that
    level; `levels` maps each level to the row's cell expression. Adds `<value>_<level>` for each of
    `values`. A small lookup is broadcast once per level. A larger one is joined to the distinct
    cell combinations first, so `df` itself is joined only once.
    """
    level_column, cell_column = level_columns

    def join_levels(
        result_df: DataFrame, cell_exprs: Iterable[str], join_fn: Callable
    ) -> DataFrame:
        for level, cell_expr in zip(levels, cell_exprs):
            level_df = lookup_df.filter(
                f"{level_column} = {literal(level)}"
            ).selectExpr(
                *on,
                f"{cell_column} AS _cell",
                *(f"{name} AS {name}_{level}" for name in values),
            )
            result_df = join_fn(
                with_columns(result_df, _cell=cell_expr),
                level_df,
                [*on, "_cell"],
                "left",
            )
        return result_df.drop("_cell")

    if fits_broadcast_limit(lookup_df):
        return join_levels(df, levels.values(), join_lookup)
    # A struct join key is null-safe: it matches even when some of its cells are null.
    keyed_df = with_columns(
        df, _key=f"struct({', '.join(on)}, {array_of(levels.values())} AS cells)"
    )
    keys_df = keyed_df.select("_key", *on).distinct()
    resolved_df = join_levels(
        keys_df, (f"_key.cells[{i}]" for i in range(len(levels))), DataFrame.join
    )
    return join_group_stats(keyed_df, resolved_df.drop(*on), ["_key"]).drop("_key")


def coalesce_tables(tables: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Return one row per key, taken from the first table that contains the key."""
    ranked_df = union_by_name(
        with_columns(table, _rank=str(rank)) for rank, table in enumerate(tables)
    )
    return keep_first(ranked_df, keys, "_rank").drop("_rank")


def apply_overrides(
    df: DataFrame, overrides_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert `overrides_df`, replacing all rows for matching keys and inserting new keys."""
    unchanged_df = join_many_to_one(
        df, overrides_df.select(*keys).distinct(), keys, "left_anti"
    )
    return unchanged_df.unionByName(overrides_df)


def copy_donor_rows(df: DataFrame, donors_df: DataFrame, column: str) -> DataFrame:
    """Return copies of the rows whose `column` matches a `donor`, with it set to the `target`."""
    matched_df = df.join(donors_df.selectExpr(f"donor AS {column}", "target"), column)
    return with_columns(matched_df, **{column: "target"}).select(df.columns)


def constant_table(
    spark: SparkSession, columns: Sequence[str], rows: Iterable[Sequence[Scalar]]
) -> DataFrame:
    """Build an inline table from a small number of configuration rows."""
    values_sql = ", ".join(f"({', '.join(map(literal, row))})" for row in rows)
    return spark.sql(
        f"SELECT * FROM VALUES {values_sql} AS configured({', '.join(columns)})"
    )


def complete_grid(
    df: DataFrame,
    axes: Mapping[str | tuple[str, ...], Iterable],
    counts: Sequence[str] = (),
) -> DataFrame:
    """Return a row for every combination of `axes`, so reports include empty cells.

    An axis maps a column to its values, or a tuple of columns to tuples of values. In added rows,
    the `counts` columns are 0 and the remaining columns are null.
    """
    columns, axis_values = [], []
    for axis, values in axes.items():
        is_single_column = isinstance(axis, str)
        columns += [axis] if is_single_column else axis
        axis_values.append(
            [(value,) if is_single_column else tuple(value) for value in values]
        )
    grid_rows = (
        sum(combination, ()) for combination in itertools.product(*axis_values)
    )
    grid_df = constant_table(df.sparkSession, columns, grid_rows).join(
        df, columns, "left"
    )
    return with_columns(grid_df, **{name: f"coalesce({name}, 0)" for name in counts})
