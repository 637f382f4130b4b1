"""Descriptive statistics per group: profiles, inequality, correlations and missing values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from hearthstat.functions.aggregates import correlation
from hearthstat.functions.expressions import (
    Expression,
    Scalar,
    all_not_null,
    with_columns,
    explode_cases,
    literal,
    alias_columns,
    is_in,
)
from hearthstat.operators.ordered import rank_weighted_sums
from hearthstat.operators.quantiles import Quantile, median, summarize
from hearthstat.runtime import groups_fit_in_task

# Added to every value so that an all-zero group has a Gini of 0 instead of null.
GINI_FLOOR = 1e-7
# Offset added to all values when the minimum is negative. "add_min" shifts them further below
# zero; it exists only to reproduce results that were published that way.
GINI_SHIFTS = {
    "subtract_min": "greatest(-value_min, 0)",
    "add_min": "least(value_min, 0)",
}
MEDIAN_ONLY = {"median_value": 0.5}
PROFILE_PERCENTILES = {"p1": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def melt(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Unpivot `columns` into `measure` (the column name) and `value`."""
    return df.select(
        *by, explode_cases(["measure", "value"], {c: f"double({c})" for c in columns})
    )


def value_counts(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Count the occurrences of each non-null value, most frequent first."""
    counts_df = df.filter(all_not_null([*by, column])).groupBy(*by, column).count()
    return counts_df.orderBy(*by, desc("count"), column)


def describe(
    df: DataFrame,
    value: str,
    by: Sequence[str] = (),
    percentiles: Mapping[str, float] = MEDIAN_ONLY,
    groups_fit: bool = False,
) -> DataFrame:
    """Compute the count, mean, sample standard deviation, range and exact percentiles of `value`."""
    agg_exprs = {
        "n": f"count({value})",
        "mean_value": f"avg({value})",
        "sd": f"stddev_samp({value})",
        "min_value": f"min({value})",
        **{name: Quantile(value, p) for name, p in percentiles.items()},
        "max_value": f"max({value})",
    }
    return summarize(df, by, agg_exprs, groups_fit=groups_fit)


def gini(
    df: DataFrame, value: str, by: Sequence[str] = (), negatives: str = "subtract_min"
) -> DataFrame:
    """Compute `n`, `mean_value` and the exact `gini` of each group's non-null values.

    The mean uses the raw values. For the Gini, a negative minimum is shifted to zero by default.
    Shifting all values equally changes only their sum, so it needs no extra pass.
    """
    values_df = df.select(*by, *alias_columns(value=f"double({value})")).filter(
        all_not_null([*by, "value"])
    )
    shifted_sum = (
        f"(value_sum + n * {GINI_SHIFTS[negatives]} + n * {literal(GINI_FLOOR)})"
    )
    return rank_weighted_sums(values_df, by, ["value"], ["value"]).selectExpr(
        *by,
        "n",
        "value_sum / n AS mean_value",
        f"if(value_min = value_max, 0D, try_divide(value_spread, n * {shifted_sum})) AS gini",
    )


def distribution_profile(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    percentiles: Mapping[str, float] = PROFILE_PERCENTILES,
) -> DataFrame:
    """Compute `describe` and the Gini for several columns, with one row per group and `measure`."""
    keys = [*by, "measure"]
    long_df = melt(df, columns, by)
    groups_fit = groups_fit_in_task(df, by)
    gini_df = gini(long_df, "value", keys).select(*keys, "gini")
    return describe(long_df, "value", keys, percentiles, groups_fit).join(
        gini_df, keys, "left"
    )


def corr_matrix(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the Pearson `correlation` of each column pair over its `n` pairwise-complete rows."""
    pairs = {
        pair_id: (literal(a), literal(b), f"double({a})", f"double({b})")
        for pair_id, (a, b) in enumerate(product(columns, repeat=2))
    }
    pairs_df = df.select(
        *by, explode_cases(["_pair", "measure_a", "measure_b", "a", "b"], pairs)
    )
    return pairs_df.groupBy(*by, "measure_a", "measure_b").agg(
        *alias_columns(n="count(a, b)", correlation=correlation("a", "b"))
    )


def compare_pairs(
    df: DataFrame,
    measures: Mapping[str, str],
    by: Sequence[str] = (),
    **aggregates: Expression,
) -> DataFrame:
    """Compare two measures of the same quantity over the `n` rows where both are non-null.

    Returns `mean_<name>` and `median_<name>` for both `measures`, and their `correlation`. Any
    additional `aggregates` are computed over all rows.
    """
    paired_exprs = {
        name: f"if({all_not_null(measures.values())}, {x}, NULL)"
        for name, x in measures.items()
    }
    agg_exprs = {
        "n": f"count({', '.join(measures.values())})",
        **{f"mean_{name}": f"avg({value})" for name, value in paired_exprs.items()},
        **{f"median_{name}": median(value) for name, value in paired_exprs.items()},
        "correlation": correlation(*measures.values()),
    }
    return summarize(df, by, agg_exprs | aggregates)


def summarize_missing_values(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    unknown: Sequence[Scalar] = (),
) -> DataFrame:
    """Count nulls, `unknown` sentinels, zeros and negative values per group and column."""
    long_df = melt(df, columns, by).withColumnRenamed("measure", "column_name")
    counts_df = long_df.groupBy(*by, "column_name").agg(
        *alias_columns(
            row_count="count(*)",
            null_count="count_if(value IS NULL)",
            unknown_count=f"count_if({is_in('value', unknown)})",
            zero_count="count_if(value = 0)",
            negative_count="count_if(value < 0)",
        )
    )
    return with_columns(
        counts_df, missing_share="(null_count + unknown_count) / row_count"
    )
