"""Percentile trimming: null out outlier values, or flag and drop outlier rows and entities."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, zip_longest

from pyspark.sql import DataFrame

from hearthstat.functions.aggregates import totals
from hearthstat.functions.arithmetic import exceeds
from hearthstat.functions.expressions import all_not_null, with_columns, literal
from hearthstat.operators.quantiles import Quantile, summarize
from hearthstat.operators.relational import join_group_stats, join_prepared_stats
from hearthstat.operators.skew import join_many_to_one
from hearthstat.runtime import (
    groups_fit_in_task,
    inline_if_tiny,
    prepare_lookup,
    materialize,
)


@dataclass(frozen=True)
class QuantileCutoff:
    """Outlier rule for values strictly below quantile `low` or strictly above quantile `high`.

    Only rows matching `where` contribute to the quantiles and can be outliers. Nulls never are.
    """

    value: str
    low: float | None = None
    high: float | None = None
    where: str = "true"


@dataclass(frozen=True)
class _Bound:
    name: str
    quantile: Quantile
    upper: bool

    @property
    def crossed(self) -> str:
        value = self.quantile.value
        return exceeds(value, self.name) if self.upper else exceeds(self.name, value)


def _build_bounds(cutoffs: Sequence[QuantileCutoff], prefix: str) -> list[_Bound]:
    """Build the bounds in the order they are applied, with each cutoff's upper bound first."""
    bound_specs = [
        (Quantile(f"if({cutoff.where}, {cutoff.value}, NULL)", p), is_upper)
        for cutoff in cutoffs
        for p, is_upper in ((cutoff.high, True), (cutoff.low, False))
        if p is not None
    ]
    return [_Bound(f"_{prefix}_{i}", *spec) for i, spec in enumerate(bound_specs)]


def _any_bound_exceeded(bounds: Sequence[_Bound]) -> str:
    return "(" + (" OR ".join(bound.crossed for bound in bounds) or "false") + ")"


def _quantile_window_expr(quantile: Quantile, by: Sequence[str]) -> str:
    percentile_expr = f"percentile({quantile.value}, {literal(float(quantile.p))})"
    return f"if({all_not_null(by)}, {percentile_expr} OVER (PARTITION BY {', '.join(by)}), NULL)"


def _with_flags(
    df: DataFrame, bounds_by_flag: Mapping[str, Sequence[_Bound]]
) -> DataFrame:
    return with_columns(
        df,
        **{
            flag: _any_bound_exceeded(bounds) for flag, bounds in bounds_by_flag.items()
        },
    )


def flag_outliers(
    df: DataFrame, by: Sequence[str] = (), **cutoffs_by_flag: Sequence[QuantileCutoff]
) -> DataFrame:
    """Add a boolean column per keyword, true if the row is an outlier under any of its cutoffs.

    All bounds are computed together from the same rows.
    """
    bounds_by_flag = {
        flag: _build_bounds(cutoffs, flag) for flag, cutoffs in cutoffs_by_flag.items()
    }
    quantiles = {
        bound.name: bound.quantile for bound in chain(*bounds_by_flag.values())
    }
    with_bounds_df = (
        join_group_stats(df, summarize(df, by, quantiles), by) if quantiles else df
    )
    return _with_flags(with_bounds_df, bounds_by_flag).select(
        *df.columns, *cutoffs_by_flag
    )


def trim_rows(
    df: DataFrame,
    cutoffs: Sequence[QuantileCutoff],
    by: Sequence[str] = (),
    entity: Sequence[str] = (),
) -> DataFrame:
    """Drop outlier rows or, if `entity` is given, all rows of every entity with an outlier."""
    flagged_df = flag_outliers(df, by, _extreme=cutoffs)
    if not entity:
        return flagged_df.filter("NOT _extreme").drop("_extreme")
    outlier_keys_df = flagged_df.filter("_extreme").select(*entity).distinct()
    return join_many_to_one(df, outlier_keys_df, entity, "left_anti")


def trim_entities(
    df: DataFrame,
    entity: Sequence[str],
    amounts: Sequence[str],
    cutoffs: Sequence[QuantileCutoff],
    by: Sequence[str] = (),
) -> DataFrame:
    """Sum `amounts` per entity and drop all rows of entities whose totals are outliers."""
    keys = [*by, *entity]
    totals_df = materialize(df.groupBy(*keys).agg(*totals(*amounts)))
    outlier_keys_df = (
        flag_outliers(totals_df, by, _extreme=cutoffs).filter("_extreme").select(*keys)
    )
    return join_many_to_one(df, prepare_lookup(outlier_keys_df), keys, "left_anti")


def trim_values(
    df: DataFrame, by: Sequence[str] = (), **cutoffs_by_flag: Sequence[QuantileCutoff]
) -> DataFrame:
    """Set outliers to null by applying bounds sequentially, without dropping rows.

    Each keyword gives a sequence of cutoffs on plain columns. Each bound is computed over the rows
    within all earlier bounds, and a row outside any bound has all of the sequence's columns set to
    null. The keyword names a flag column that marks those rows.

    If every group fits in a task, window functions compute all bounds in one shuffle. Otherwise the
    sequences share their passes over `df`, and only the bounds table is carried between passes, so
    the query plan does not grow with the number of cutoffs.
    """
    bounds_by_flag = {
        flag: _build_bounds(cutoffs, flag) for flag, cutoffs in cutoffs_by_flag.items()
    }
    steps = [
        [(bound, _any_bound_exceeded(bounds[:i])) for i, bound in enumerate(bounds)]
        for bounds in bounds_by_flag.values()
    ]
    groups_fit = groups_fit_in_task(df, by)
    row_filter = " OR ".join(
        f"({cutoff.where})" for cutoff in chain(*cutoffs_by_flag.values())
    )
    with_bounds_df, bound_columns = df, []
    for step in zip_longest(*steps):
        quantiles = {
            bound.name: Quantile(
                f"if({already_trimmed}, NULL, {bound.quantile.value})", bound.quantile.p
            )
            for bound, already_trimmed in filter(None, step)
        }
        if by and groups_fit:
            with_bounds_df = with_columns(
                with_bounds_df,
                **{name: _quantile_window_expr(q, by) for name, q in quantiles.items()},
            )
        else:
            agg_exprs = {name: f"max({name})" for name in bound_columns} | quantiles
            stats_df = inline_if_tiny(
                summarize(with_bounds_df.filter(row_filter), by, agg_exprs, groups_fit)
            )
            with_bounds_df, bound_columns = join_prepared_stats(df, stats_df, by), list(
                agg_exprs
            )

    nullify_exprs = {
        cutoff.value: f"if({flag}, NULL, {cutoff.value})"
        for flag, cutoffs in cutoffs_by_flag.items()
        for cutoff in cutoffs
    }
    return with_columns(
        _with_flags(with_bounds_df, bounds_by_flag), **nullify_exprs
    ).select(*df.columns, *cutoffs_by_flag)
