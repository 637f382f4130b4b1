"""The within estimator, with standard errors clustered by entity (Arellano 1987).

Slopes and standard errors are both derived from per-entity centred cross-products. Rows are
aggregated once, without window functions, so an entity can have any number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hearthstat.estimation.moments import centred_product, solve, symmetric_matrix
from hearthstat.functions.distributions import t_critical
from hearthstat.functions.expressions import (
    all_not_null,
    array_of,
    with_columns,
    explode_cases,
    alias_columns,
)
from hearthstat.operators.relational import join_group_stats
from hearthstat.runtime import materialize


def _product_column_name(i: int, j: int) -> str:
    return f"_p{min(i, j)}_{max(i, j)}"


def compute_entity_moments(
    df: DataFrame, y: str, xs: Sequence[str], entity: str, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the sufficient statistics for `fit_within`, one row per group and entity."""
    variables = [f"double({name})" for name in [*xs, y]]
    products = {
        _product_column_name(i, j): centred_product(variables[i], variables[j])
        for i, j in combinations_with_replacement(range(len(variables)), 2)
    }
    sums_of_squares = {
        f"_s{i}": f"sum({name} * {name})" for i, name in enumerate(variables)
    }
    complete_rows = df.filter(all_not_null([entity, *xs, y]))
    return complete_rows.groupBy(*by, entity).agg(
        *alias_columns(_rows="count(*)", **products, **sums_of_squares)
    )


def fit_within(
    moments: DataFrame,
    xs: Sequence[str],
    by: Sequence[str] = (),
    confidence_level: float = 0.95,
    small_sample: bool = True,
) -> DataFrame:
    """Fit `panel_fe` from `compute_entity_moments` output, which may have added grouping columns."""
    k = len(xs)
    moments = moments.filter(all_not_null(by))
    pooled = moments.groupBy(*by).agg(
        *alias_columns(
            products=symmetric_matrix(
                k + 1, lambda i, j: f"sum({_product_column_name(i, j)})"
            ),
            raw_squares=array_of(f"sum(_s{i})" for i in range(k + 1)),
        )
    )
    fits = solve(pooled, k).selectExpr(*by, "slopes AS _slopes", "inverse AS _inverse")

    def build_score_expr(i: int) -> str:
        return " - ".join(
            [
                _product_column_name(i, k),
                *(f"{_product_column_name(i, j)} * _slopes[{j}]" for j in range(k)),
            ]
        )

    def build_influence_expr(i: int) -> str:
        return " + ".join(
            f"_inverse[{i * k + j}] * ({build_score_expr(j)})" for j in range(k)
        )

    agg_exprs = alias_columns(
        n="coalesce(sum(_rows), 0)",
        entities="count(*)",
        _coefs=array_of(f"max(_slopes[{i}])" for i in range(k)),
        _variances=array_of(
            f"sum(pow({build_influence_expr(i)}, 2))" for i in range(k)
        ),
    )
    group_stats = join_group_stats(moments, fits, by).groupBy(*by).agg(*agg_exprs)
    residual_dof = f"(n - {k} - entities)"
    correction = f"try_divide(n, n - {k})" if small_sample else "1"
    terms = {
        x: (
            f"if({residual_dof} >= 1, _coefs[{i}], NULL)",
            f"if({residual_dof} >= 1, sqrt(_variances[{i}] * {correction}), NULL)",
        )
        for i, x in enumerate(xs)
    }
    estimates = group_stats.select(
        *by, "n", "entities", explode_cases(["term", "coef", "se"], terms)
    )
    return with_columns(
        estimates, half_width=col("se") * t_critical(residual_dof, confidence_level)
    )


def panel_fe(
    df: DataFrame,
    y: str,
    xs: Sequence[str],
    entity: str,
    by: Sequence[str] = (),
    confidence_level: float = 0.95,
    small_sample: bool = True,
) -> DataFrame:
    """Fit least squares with entity fixed effects and return one row per group and `term`.

    Each row has `n`, `entities`, `coef`, the clustered `se` (variance scaled by n / (n - k) if
    `small_sample`) and the `half_width` of a t interval with n - k - entities degrees of freedom.
    Estimates are null if there are no residual degrees of freedom or the regressors are collinear.
    """
    moments = materialize(compute_entity_moments(df, y, xs, entity, by))
    return fit_within(moments, xs, by, confidence_level, small_sample)
