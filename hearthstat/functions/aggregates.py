"""Aggregate expressions for `groupBy(...).agg(...)`."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from hearthstat.functions.expressions import all_not_null


def total(value: str, where: str | None = None) -> Column:
    """Sum `value` over rows matching `where`, returning 0 instead of null for an empty sum."""
    filter_clause = f" FILTER (WHERE {where})" if where else ""
    return expr(f"coalesce(sum({value}){filter_clause}, 0)")


def totals(*columns: str) -> list[Column]:
    """Return the `total` of each column, aliased to the column's name."""
    return [expr(f"coalesce(sum({name}), 0) AS {name}") for name in columns]


def correlation(x: str, y: str) -> Column:
    """Return the Pearson correlation over non-null pairs, or null if either input is constant."""
    pair_filter = f"FILTER (WHERE {all_not_null([x, y])})"
    has_variance = " AND ".join(
        f"min({column}) {pair_filter} < max({column}) {pair_filter}"
        for column in (x, y)
    )
    stddev_product = f"stddev_pop({x}) {pair_filter} * stddev_pop({y}) {pair_filter}"
    return expr(
        f"if({has_variance}, try_divide(covar_pop({x}, {y}), {stddev_product}), NULL)"
    )
