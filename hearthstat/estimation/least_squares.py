"""Ordinary least squares with an intercept, for any number of groups at once.

Rows are aggregated to means and centred cross-products before any shuffle. Robust standard errors
need an extra pass to compute each row's influence on the coefficients. Rows with a null model
variable or group key are skipped. Groups that cannot be estimated get null estimates.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from hearthstat.estimation.moments import centred_product, solve, symmetric_matrix
from hearthstat.functions.distributions import normal_critical
from hearthstat.functions.expressions import (
    all_not_null,
    array_of,
    with_columns,
    explode_cases,
    literal,
    alias_columns,
)
from hearthstat.operators.relational import join_group_stats, join_prepared_stats
from hearthstat.operators.variables import add_group_mean
from hearthstat.runtime import prepare_lookup, materialize

INTERCEPT = "intercept"
# Single-pass covariances buffer four values per pair. Above this many variables they exceed
# Spark's codegen limits, and computing the means in a separate pass is several times faster.
_MAX_SINGLE_PASS_VARIABLES = 4
# Treat a fit as perfect if its residuals are only floating-point error.
_HAS_ERROR_VARIANCE = "identified AND tss > 0 AND ssr > 1e-13 * tss"


def _drop_incomplete_rows(
    df: DataFrame, y: str, xs: Sequence[str], by: Sequence[str]
) -> DataFrame:
    return df.filter(all_not_null([*by, *xs, y]))


def _compute_moments(
    df: DataFrame, variables: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute `n`, `means` and centred cross-products (`products`) for each group."""
    n_variables = len(variables)
    if n_variables <= _MAX_SINGLE_PASS_VARIABLES:
        products = symmetric_matrix(
            n_variables, lambda i, j: centred_product(variables[i], variables[j])
        )
    else:
        df = with_columns(
            add_group_mean(df, by, **{f"_m{i}": v for i, v in enumerate(variables)}),
            **{f"_c{i}": f"{v} - _m{i}" for i, v in enumerate(variables)},
        )
        products = symmetric_matrix(n_variables, lambda i, j: f"sum(_c{i} * _c{j})")
    means = array_of(f"avg({variable})" for variable in variables)
    return df.groupBy(*by).agg(
        *alias_columns(n="count(*)", means=means, products=products)
    )


def _fit(df: DataFrame, y: str, xs: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Fit each group and return its `n`, `means`, `intercept` and the columns added by `solve`."""
    moments = _compute_moments(df, [*xs, y], by)
    k = len(xs)
    raw_squares = (
        f"transform(means, (mean, i) -> products[i * {k + 2}] + n * mean * mean)"
    )
    slopes_dot_means = " + ".join(f"slopes[{i}] * means[{i}]" for i in range(k))
    return with_columns(
        solve(with_columns(moments, raw_squares=raw_squares), k),
        identified=f"identified AND n > {k + 1}",
        intercept=f"means[{k}] - ({slopes_dot_means})",
    )


def ols(df: DataFrame, y: str, xs: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Fit OLS and return `coef`, classical `se` and fit statistics per group and `term`.

    The statistics are `n`, `r2`, `adj_r2`, `f_stat` (joint test of all slopes), `aic` and `bic`.
    All values except `n` are null if terms are collinear or there is no residual variance.
    """
    k = len(xs)
    fits = materialize(_fit(_drop_incomplete_rows(df, y, xs, by), y, xs, by))
    fits = with_columns(fits, ssr=f"if({_HAS_ERROR_VARIANCE}, ssr, NULL)")
    variance = f"try_divide(ssr, n - {k + 1})"
    quadratic_form = (
        f"transform(inverse, (b, i) -> b * means[int(i / {k})] * means[i % {k}])"
    )
    terms = {
        INTERCEPT: (
            "intercept",
            f"aggregate({quadratic_form}, try_divide(1, n), (a, b) -> a + b)",
        ),
        **{x: (f"slopes[{i}]", f"inverse[{i * (k + 1)}]") for i, x in enumerate(xs)},
    }
    deviance = f"n * (ln({literal(2 * math.pi)} * try_divide(ssr, n)) + 1)"
    return fits.select("*", explode_cases(["term", "coef", "leverage"], terms)).select(
        *by,
        "term",
        "n",
        *alias_columns(
            coef="if(ssr IS NULL, NULL, coef)",
            se=f"sqrt({variance} * leverage)",
            r2="1 - try_divide(ssr, tss)",
            adj_r2=f"1 - try_divide({variance} * (n - 1), tss)",
            f_stat=f"(tss - ssr) / {k} / {variance}",
            aic=f"{deviance} + {2 * (k + 1)}",
            bic=f"{deviance} + {k + 1} * ln(n)",
        ),
    )


def ols_robust(
    df: DataFrame,
    y: str,
    xs: Sequence[str],
    by: Sequence[str] = (),
    level: float = 0.95,
) -> DataFrame:
    """Fit OLS and return `n`, `r2`, `coef`, HC1 `se` and normal `half_width` per group and `term`.

    A coefficient is a weighted sum of the outcomes, and its variance is the sum of the squared
    products of those weights and the residuals (MacKinnon and White 1985).
    """
    k = len(xs)
    complete_rows = _drop_incomplete_rows(df, y, xs, by)
    fits = _fit(complete_rows, y, xs, by).select(*by, *alias_columns(_fit="struct(*)"))
    centred = with_columns(
        join_group_stats(complete_rows, fits, by),
        **{f"_c{i}": f"{v} - _fit.means[{i}]" for i, v in enumerate([*xs, y])},
    )

    def build_dot_product(array_field: str, offset: int, col_prefix: str) -> str:
        return (
            "("
            + " + ".join(
                f"_fit.{array_field}[{offset + j}] * {col_prefix}{j}" for j in range(k)
            )
            + ")"
        )

    weighted = with_columns(
        centred,
        _residual=f"_c{k} - {build_dot_product('slopes', 0, '_c')}",
        **{f"_w{i}": build_dot_product("inverse", i * k, "_c") for i in range(k)},
    )
    terms = {
        INTERCEPT: (
            "_fit.intercept",
            f"(try_divide(1, _fit.n) - {build_dot_product('means', 0, '_w')})",
        ),
        **{x: (f"_fit.slopes[{i}]", f"_w{i}") for i, x in enumerate(xs)},
    }
    group_stats = weighted.groupBy(*by).agg(
        *alias_columns(
            n="count(*)",
            _identified="bool_and(_fit.identified)",
            _r2="max(1 - try_divide(_fit.ssr, _fit.tss))",
            _coefs=array_of(f"max({coef})" for coef, _ in terms.values()),
            _variances=array_of(
                f"sum(pow(_residual * {w}, 2))" for _, w in terms.values()
            ),
        )
    )
    term_cases = {
        term: (f"_coefs[{i}]", f"_variances[{i}]") for i, term in enumerate(terms)
    }
    se = f"if(_identified, sqrt(_variance * try_divide(n, n - {k + 1})), NULL)"
    return group_stats.select(
        "*", explode_cases(["term", "_coef", "_variance"], term_cases)
    ).select(
        *by,
        "term",
        "n",
        *alias_columns(
            r2="if(_identified, _r2, NULL)",
            coef="if(_identified, _coef, NULL)",
            se=se,
            half_width=f"{literal(normal_critical(level))} * {se}",
        ),
    )


def residualize(
    df: DataFrame,
    residual_cols: Mapping[str, str],
    xs: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add residuals from regressing outcomes on `xs`; `residual_cols` maps new columns to outcomes.

    All outcomes are fitted together. Rows excluded from a fit are kept with a null residual.
    """
    outcomes = {name: f"double({y})" for name, y in residual_cols.items()}
    keys = [*by, "_outcome"]
    unpivoted = df.select(*by, *xs, explode_cases(["_outcome", "_y"], outcomes))
    fits = _fit(_drop_incomplete_rows(unpivoted, "_y", xs, keys), "_y", xs, keys)
    fits = prepare_lookup(
        fits.filter(_HAS_ERROR_VARIANCE).select(*keys, "intercept", "slopes")
    )
    fitted_expr = " + ".join(
        ["_intercept", *(f"_slopes[{i}] * {x}" for i, x in enumerate(xs))]
    )
    for name, y in residual_cols.items():
        fit = fits.filter(f"_outcome = {literal(name)}")
        fit = fit.selectExpr(*by, "intercept AS _intercept", "slopes AS _slopes")
        df = with_columns(
            join_prepared_stats(df, fit, by), **{name: f"{y} - ({fitted_expr})"}
        )
        df = df.drop("_intercept", "_slopes")
    return df
