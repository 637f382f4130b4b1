"""Column cleaning and derivation, including transforms based on group statistics."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from hearthstat.functions.arithmetic import exceeds, null_if_in, ratio
from hearthstat.functions.expressions import (
    Scalar,
    with_columns,
    literal,
    alias_columns,
)
from hearthstat.operators.quantiles import Quantile, summarize
from hearthstat.operators.relational import join_group_stats
from hearthstat.runtime import materialize


def sentinels_to_null(
    df: DataFrame, sentinels: Mapping[str, Iterable[Scalar]]
) -> DataFrame:
    """Replace each column's sentinel values for "unknown" or "other" with null."""
    return with_columns(
        df, **{name: null_if_in(name, values) for name, values in sentinels.items()}
    )


def cap_to_total(df: DataFrame, columns: Sequence[str], total: str) -> DataFrame:
    """Cap each column at `total`. Unlike `least`, leave it unchanged if either side is null."""
    return with_columns(
        df, **{name: f"if({name} > {total}, {total}, {name})" for name in columns}
    )


def scale(
    df: DataFrame, columns: Sequence[str], factor: str, suffix: str = ""
) -> DataFrame:
    """Multiply columns by a factor, in place or into new columns with a `suffix`."""
    return with_columns(
        df, **{name + suffix: f"{name} * ({factor})" for name in columns}
    )


def divide(
    df: DataFrame, columns: Sequence[str], divisor: str, suffix: str = ""
) -> DataFrame:
    """Divide columns, in place or into new columns with a `suffix`; a divisor of 0 gives null."""
    return with_columns(df, **{name + suffix: ratio(name, divisor) for name in columns})


def one_hot(df: DataFrame, column: str, dummies: Mapping[str, Scalar]) -> DataFrame:
    """Add a 0/1 column for each named level. The base level and nulls are encoded as all zeros."""
    return with_columns(
        df, **{name: f"int({column} <=> {literal(v)})" for name, v in dummies.items()}
    )


def shifted_log(
    df: DataFrame, log_columns: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Add ln(x + |group minimum of x|) under each name in `log_columns`.

    The shift keeps negative values in the sample. It applies even if the minimum is positive, and
    ln(0) is null. `df` is evaluated twice and must produce exactly the same x both times, so
    materialize it if x is a sum over rows.
    """
    shift_exprs = {
        f"_shift_{name}": f"abs(min({value}))" for name, value in log_columns.items()
    }
    with_shifts_df = join_group_stats(
        df, df.groupBy(*by).agg(*alias_columns(**shift_exprs)), by
    )
    log_exprs = {
        name: f"ln({value} + _shift_{name})" for name, value in log_columns.items()
    }
    return with_columns(with_shifts_df, **log_exprs).drop(*shift_exprs)


def add_group_mean(df: DataFrame, by: Sequence[str], **means: str) -> DataFrame:
    """Add group means, including the current row, using a join to avoid a window shuffle."""
    mean_exprs = {name: f"avg({value})" for name, value in means.items()}
    return join_group_stats(df, df.groupBy(*by).agg(*alias_columns(**mean_exprs)), by)


def fill_with_mean(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Impute nulls with the unweighted mean of the group's non-null values."""
    means = {f"_mean_{name}": name for name in columns}
    fill_exprs = {name: f"coalesce({name}, {mean})" for mean, name in means.items()}
    return with_columns(add_group_mean(df, by, **means), **fill_exprs).drop(*means)


def share_of_total(
    df: DataFrame, amount: str, name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's share of its group total as column `name`. Intended for aggregated tables."""
    df = materialize(df)
    totals_df = df.groupBy(*by).agg(*alias_columns(_total=f"sum({amount})"))
    return with_columns(
        join_group_stats(df, totals_df, by), **{name: ratio(amount, "_total")}
    ).drop("_total")


def quantile_bins(
    df: DataFrame,
    bin_columns: Mapping[str, str],
    num_bins: int,
    by: Sequence[str] = (),
    decimals: int | None = None,
    copies: str = "1",
) -> DataFrame:
    """Add a bin index under each name in `bin_columns`: the count of edges strictly below a value.

    Equal values share a bin, which `ntile` does not guarantee, and equal edges leave a bin empty.
    For rounded values, pass `decimals` to round the edges to the same precision. `copies` is each
    row's frequency weight when computing the edges, and may be 0.
    """
    edges = {
        name: [f"_edge_{name}_{i}" for i in range(1, num_bins)] for name in bin_columns
    }
    quantiles = {
        edge: Quantile(bin_columns[name], i / num_bins)
        for name in bin_columns
        for i, edge in enumerate(edges[name], start=1)
    }
    edges_df = summarize(df.filter(f"{copies} > 0"), by, quantiles, copies=copies)
    if decimals is not None:
        edges_df = with_columns(
            edges_df, **{edge: f"round({edge}, {decimals})" for edge in quantiles}
        )

    def build_bin_expr(value: str, edge_columns: Sequence[str]) -> str:
        conditions = (
            exceeds(value, e) if decimals is None else f"{value} > {e}"
            for e in edge_columns
        )
        count_expr = " + ".join(f"int({condition})" for condition in conditions)
        return f"if({value} IS NULL OR {edge_columns[0]} IS NULL, NULL, {count_expr})"

    bin_exprs = {
        name: build_bin_expr(value, edges[name]) for name, value in bin_columns.items()
    }
    return with_columns(join_group_stats(df, edges_df, by), **bin_exprs).drop(
        *quantiles
    )
