"""Least squares on additive categorical factors, each with any number of levels.

Rows are first aggregated by distinct combination of levels, and the outcome is centred. Each model
then absorbs its highest-cardinality factor. All models are fitted together.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from hearthstat.estimation.absorbed import (
    OUTCOME,
    AbsorbedFit,
    ModelDimensions,
    fit_absorbed,
    sum_terms_by_level,
    outer_products,
)
from hearthstat.estimation.least_squares import INTERCEPT
from hearthstat.estimation.matrices import (
    ENTRY_COLUMNS,
    multiply_matrices,
    scale_matrix,
    add_matrices,
    transpose,
)
from hearthstat.functions.expressions import (
    all_not_null,
    array_of,
    with_columns,
    explode_cases,
    alias_columns,
)
from hearthstat.operators.relational import (
    join_group_stats,
    constant_table,
    join_prepared_stats,
    union_by_name,
)
from hearthstat.runtime import prepare_lookup, materialize

ModelFilters = Mapping[tuple[str, ...], str]
_LEVEL_KEYS = ["model", "row"]


class _Design(NamedTuple):
    """Model inputs. Levels are encoded as "<factor>=<level>"; `bases` holds each factor's lowest."""

    models: DataFrame
    cells: DataFrame
    sizes: ModelDimensions


def compare_factor_models(
    df: DataFrame, y: str, models: ModelFilters, by: Sequence[str] = ()
) -> DataFrame:
    """Fit all models at once and return `factors`, `n`, `k`, `r2` and `adj_r2` per group and model.

    `models` maps each tuple of factors to a filter selecting the rows to fit on. `k` counts the
    independent parameters, so collinear levels are allowed.
    """
    design = _build_design(df, y, models, by)
    sums_of_squares = design.cells.groupBy("model").agg(
        *alias_columns(
            in_cells="sum(squares)", tss="sum(squares + weight * outcome * outcome)"
        )
    )
    fits = fit_absorbed(design.cells, design.sizes).quality.join(
        sums_of_squares, "model"
    )
    fits = with_columns(
        fits.join(design.models, "model"), k="int(absorbed_levels + rank)"
    )
    unexplained_share = (
        "if(n > k AND varies, try_divide(least(ssr + in_cells, tss), tss), NULL)"
    )
    return fits.selectExpr(
        *by,
        "factors",
        "n",
        "k",
        f"1 - {unexplained_share} AS r2",
        f"1 - {unexplained_share} * try_divide(n - 1, n - k) AS adj_r2",
    )


def fit_factor_models(
    df: DataFrame, y: str, models: ModelFilters, by: Sequence[str] = ()
) -> DataFrame:
    """Estimate `coef` and HC1 `se` for each model's intercept and non-reference levels.

    Each factor's lowest level is the reference. All estimates of a model are null if its levels are
    collinear or it has no residual degrees of freedom. Models with no input rows are omitted; see
    `with_empty_models`.
    """
    design = _build_design(df, y, models, by)
    fit = fit_absorbed(design.cells, design.sizes)
    model_stats = design.models.join(fit.quality, "model")
    estimates = with_columns(
        join_group_stats(_compute_estimates(design, fit), model_stats, ["model"]),
        k="absorbed_levels + terms",
    )
    is_base = "array_contains(bases, row)"
    is_identified = "rank = terms AND n > k"
    return estimates.selectExpr(
        *by,
        "factors",
        f"if({is_base}, '{INTERCEPT}', substring_index(row, '=', 1)) AS factor",
        f"if({is_base}, 'all', substring(row, instr(row, '=') + 1)) AS factor_level",
        "n",
        f"if({is_identified}, coef + if({is_base}, centre, 0), NULL) AS coef",
        f"if({is_identified}, sqrt(greatest(variance, 0) * try_divide(n, n - k)), NULL) AS se",
    )


def with_empty_models(coefficients: DataFrame, expected_models: DataFrame) -> DataFrame:
    """Add an intercept row with null estimates for each of `expected_models` that had no rows."""
    intercepts = with_columns(
        expected_models, factor=f"'{INTERCEPT}'", factor_level="'all'"
    )
    return with_columns(
        coefficients.join(intercepts, intercepts.columns, "full"), n="coalesce(n, 0)"
    )


def ols_categorical(df: DataFrame, y: str, factors: Sequence[str]) -> DataFrame:
    """Run `fit_factor_models` for one model, returning an intercept row even for empty input."""
    expected_models = constant_table(
        df.sparkSession, ["factors"], [("+".join(factors),)]
    )
    coefficients = fit_factor_models(df, y, {tuple(factors): "true"})
    return with_empty_models(coefficients, expected_models).drop("factors")


def _build_design(
    df: DataFrame, y: str, models: ModelFilters, by: Sequence[str]
) -> _Design:
    def build_level_struct(factor: str) -> str:
        code = factor if isinstance(df.schema[factor].dataType, NumericType) else "NULL"
        return f"struct('{factor}' factor, double({code}) code, '{factor}=' || {factor} term)"

    keys = [*by, "factors"]
    model_cases = {
        "+".join(factors): (
            f"{condition} AND {all_not_null([*by, y, *factors])}",
            array_of(map(build_level_struct, factors)),
        )
        for factors, condition in models.items()
    }
    valid_rows = df.select(
        *by, y, explode_cases(["factors", "usable", "levels"], model_cases)
    ).filter("usable")
    agg_exprs = alias_columns(
        weight="count(*)",
        mean=f"avg({y})",
        squares=f"var_pop({y}) * count(*)",
        low=f"min({y})",
        high=f"max({y})",
    )
    cells = valid_rows.groupBy(*keys, "levels").agg(*agg_exprs)
    cells = materialize(with_columns(cells, model=f"xxhash64({', '.join(keys)})"))

    factor_stats = (
        cells.selectExpr("*", "inline(levels)")
        .groupBy("model", *keys, "factor")
        .agg(
            *alias_columns(
                size="count(DISTINCT term)",
                base="min(struct(code, term)).term",
                n="sum(weight)",
                centre="sum(weight * mean) / sum(weight)",
                varies="min(low) < max(high)",
            )
        )
    )
    model_stats = factor_stats.groupBy("model", *keys).agg(
        *alias_columns(
            **{name: f"max({name})" for name in ("n", "centre", "varies")},
            absorbed_factor="max_by(factor, struct(size, factor))",
            absorbed_levels="max(size)",
            terms="sum(size - 1) - max(size - 1)",
            bases="collect_list(base)",
        )
    )
    model_stats = prepare_lookup(model_stats)
    max_dims = model_stats.selectExpr(
        "max(n)", "max(absorbed_levels)", "max(terms)"
    ).first()
    is_dummy = "l.factor <> absorbed_factor AND NOT array_contains(bases, l.term)"
    encoded_cells = join_prepared_stats(
        cells.drop(*keys), model_stats, ["model"]
    ).selectExpr(
        "model",
        "weight",
        "squares",
        "mean - centre AS outcome",
        "filter(levels, l -> l.factor = absorbed_factor)[0].term AS absorbed",
        f"transform(filter(levels, l -> {is_dummy}), l -> struct(l.term term, 1D value)) AS vector",
    )
    return _Design(
        model_stats, encoded_cells, ModelDimensions(*(size or 0 for size in max_dims))
    )


def _compute_estimates(design: _Design, fit: AbsorbedFit) -> DataFrame:
    """Compute the `coef` and sandwich `variance` of each level (`row`), absorbed or not."""
    n_terms = design.sizes.terms
    n_levels = design.sizes.levels
    means = fit.means.filter(f"col <> '{OUTCOME}'").select(ENTRY_COLUMNS)
    residuals = materialize(_weight_by_squared_residuals(design.cells, fit))
    level_ssr = residuals.groupBy("model", *alias_columns(row="absorbed")).agg(
        *alias_columns(squares="sum(weight)")
    )
    levels = materialize(fit.effects.join(level_ssr, _LEVEL_KEYS))

    # Per level, sum the cells' deviations from the mean vector, weighted by squared residuals.
    sums = sum_terms_by_level(residuals)
    deviations = materialize(
        add_matrices(sums, scale_matrix(means.join(levels, _LEVEL_KEYS), "-squares"))
    )
    mean_corrections = (
        scale_matrix(
            multiply_matrices(transpose(a), b, (n_terms, n_levels, n_terms)), "-1"
        )
        for a, b in ((means, deviations), (sums, means))
    )
    sandwich_meat = add_matrices(outer_products(residuals), *mean_corrections)
    term_shape = (n_terms,) * 3
    covariance = materialize(
        multiply_matrices(
            fit.inverse,
            multiply_matrices(sandwich_meat, fit.inverse, term_shape),
            term_shape,
        )
    )
    variances = covariance.filter("row = col").selectExpr(
        "model", "col", "value AS variance"
    )
    slopes = variances.join(
        fit.slopes.filter(f"col <> '{OUTCOME}'"), ["model", "col"], "right"
    )

    # Report each non-base absorbed level as a contrast against the base level.
    levels = with_columns(
        join_prepared_stats(levels, design.models, ["model"]),
        own="squares / pow(level_rows, 2)",
    )
    is_base = "array_contains(bases, row)"
    base_levels = levels.filter(is_base).selectExpr(
        "model", "struct(row, effect, own) AS base"
    )
    levels = materialize(
        with_columns(
            join_group_stats(levels, base_levels, ["model"]), sign=f"int(NOT {is_base})"
        )
    )

    def subtract_base_level(matrix: DataFrame) -> DataFrame:
        non_base_levels = levels.filter("sign = 1").selectExpr(
            "model", "base.row", "row AS level"
        )
        return add_matrices(
            matrix,
            scale_matrix(
                with_columns(non_base_levels.join(matrix, _LEVEL_KEYS), row="level"),
                "-1",
            ),
        )

    mean_contrasts = materialize(subtract_base_level(means))
    level_shape = (n_levels, n_terms, n_terms)
    cross_terms = subtract_base_level(
        scale_matrix(deviations.join(levels, _LEVEL_KEYS), "-2 / level_rows")
    )
    slope_contributions = union_by_name(
        [
            multiply_matrices(mean_contrasts, covariance, level_shape),
            multiply_matrices(cross_terms, fit.inverse, level_shape),
        ]
    )
    joined = mean_contrasts.join(
        slope_contributions.withColumnRenamed("value", "other"), ENTRY_COLUMNS[:3]
    )
    variance_adjustments = joined.groupBy(*_LEVEL_KEYS).agg(
        *alias_columns(added="sum(value * other)")
    )
    absorbed_estimates = levels.join(
        variance_adjustments, _LEVEL_KEYS, "left"
    ).selectExpr(
        *_LEVEL_KEYS,
        "effect - sign * base.effect AS coef",
        "own + sign * base.own + coalesce(added, 0) AS variance",
    )
    return absorbed_estimates.union(slopes.select("model", "col", "slope", "variance"))


def _weight_by_squared_residuals(cells: DataFrame, fit: AbsorbedFit) -> DataFrame:
    """Replace each cell's `weight` with the sum of its rows' squared residuals."""
    terms = cells.selectExpr("*", "explode_outer(vector.term) AS col")
    passthrough_aggs = {
        name: f"any_value({name})" for name in ("weight", "squares", "outcome")
    }
    fitted = join_prepared_stats(terms, fit.slopes, ["model", "col"]).groupBy(
        "model", "absorbed", "vector"
    )
    fitted = fitted.agg(
        *alias_columns(**passthrough_aggs, from_terms="coalesce(sum(slope), 0)")
    )
    effects = fit.effects.withColumnRenamed("row", "absorbed")
    ssr_expr = "squares + weight * pow(outcome - from_terms - effect, 2) AS weight"
    with_effects = join_group_stats(fitted, effects, ["model", "absorbed"])
    return with_effects.selectExpr("model", "absorbed", "vector", ssr_expr)
