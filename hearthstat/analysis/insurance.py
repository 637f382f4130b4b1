"""Tests of consumption insurance (Townsend 1994).

Under full risk sharing, household consumption tracks regional consumption rather than household
income. The income coefficient therefore measures the deviation from full insurance.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from hearthstat.analysis.samples import (
    QUINTILE_COLUMNS,
    QUINTILES,
    RANKINGS,
    SAMPLE_KEYS,
    SUBSAMPLES,
    explode_by_ranking,
    build_estimation_sample,
    with_permanent_quintiles,
)
from hearthstat.estimation.fixed_effects import (
    compute_entity_moments,
    fit_within,
    panel_fe,
)
from hearthstat.estimation.least_squares import INTERCEPT, ols, ols_robust, residualize
from hearthstat.estimation.two_way import two_way_effects
from hearthstat.functions.expressions import (
    with_columns,
    explode_cases,
    literal,
    alias_columns,
)
from hearthstat.functions.text import cell_label
from hearthstat.operators.relational import complete_grid, union_by_name
from hearthstat.rules import STANDARD, Rules
from hearthstat.runtime import materialize, run_concurrently

# Equation name -> (outcome, regional consumption, income) columns.
EQUATIONS = {
    "diff": ("d_lnc", "d_avgc", "d_lny"),
    "level": ("lnc", "avgc", "lny"),
    "diff_food": ("d_lncfood", "d_avgc", "d_lny"),
    "level_food": ("lncfood", "avgc", "lny"),
}
MODEL_KEYS = ("design", "equation", "estimator")
MODELS = (
    ("balanced", "diff", "fe"),
    ("balanced", "level", "fe"),
    ("balanced", "diff_food", "fe"),
    ("balanced", "level_food", "fe"),
    ("balanced", "diff", "pooled"),
    ("balanced", "level", "pooled"),
    ("unbalanced", "diff", "fe"),
    ("unbalanced", "level", "fe"),
)
HOUSEHOLD_CONTROLS = (
    "age",
    "age_sq",
    "familysize",
    "region2",
    "region3",
    "region4",
    "female",
    "classeduc",
)
ATTRITION_TERMS = ("lnc", "lny", "lnw", "urban", "familysize", "age", "female")
RESIDUAL_OUTCOMES = {"u_c": "lnc", "u_food": "lncfood", "u_y": "lny"}

_GRID_DIMENSIONS = {"subsample": SUBSAMPLES, "ranking": RANKINGS, "quintile": QUINTILES}
_REGRESSORS = ("regional", "income")


def run_risk_sharing_tests(
    model_panel: DataFrame, rules: Rules = STANDARD
) -> DataFrame:
    """Build samples from a panel with model variables, assign quintiles and fit the model grid."""
    return fit_risk_sharing_grid(
        with_permanent_quintiles(build_estimation_sample(model_panel, rules))
    )


def fit_risk_sharing_grid(
    ranked_sample: DataFrame,
    extra_dimensions: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Estimate the income coefficient for every model, subsample, ranking and quintile.

    Models and quintiles are grouping keys, so each estimator runs once for the whole grid.
    `extra_dimensions` maps any additional key columns to their values.
    """
    extra_dimensions = extra_dimensions or {}
    base_keys = [*extra_dimensions, *SAMPLE_KEYS, "equation"]
    keys = [*base_keys, "ranking", "quintile"]
    equations = ranked_sample.select(
        "*", explode_cases(["equation", "outcome", *_REGRESSORS], EQUATIONS)
    )

    def filter_by_estimator(estimator: str) -> DataFrame:
        predicates = [
            f"design = '{d}' AND equation = '{e}'"
            for d, e, method in MODELS
            if method == estimator
        ]
        return equations.filter(" OR ".join(predicates))

    def fit_fixed_effects() -> DataFrame:
        # Household moments are the same for all three rankings, so compute them only once.
        moment_keys = [*base_keys, *QUINTILE_COLUMNS.values()]
        moments = materialize(
            compute_entity_moments(
                filter_by_estimator("fe"), "outcome", _REGRESSORS, "hh", moment_keys
            )
        )
        return with_columns(
            fit_within(explode_by_ranking(moments), _REGRESSORS, keys),
            estimator=literal("fe"),
        )

    def fit_pooled() -> DataFrame:
        fits = ols_robust(
            explode_by_ranking(filter_by_estimator("pooled")),
            "outcome",
            _REGRESSORS,
            keys,
        )
        return with_columns(fits, estimator=literal("pooled"))

    fits = union_by_name(
        run_concurrently(ranked_sample.sparkSession, fit_fixed_effects, fit_pooled)
    ).filter("term = 'income'")
    grid = complete_grid(
        fits,
        {**extra_dimensions, MODEL_KEYS: MODELS, **_GRID_DIMENSIONS},
        counts=["n", "entities"],
    )
    partition_clause = f"PARTITION BY {', '.join(base_keys)}, ranking"
    return grid.selectExpr(
        *extra_dimensions,
        *MODEL_KEYS,
        *_GRID_DIMENSIONS,
        "n",
        # Pooled models use the same rows as their fixed-effects counterparts, so reuse that count.
        f"max(entities) OVER ({partition_clause}, quintile) AS households",
        f"min(n) OVER ({partition_clause}) AS min_n",
        "coef",
        "se",
        "half_width",
    )


def fit_risk_sharing_with_controls(
    ranked_sample: DataFrame, model_panel: DataFrame
) -> DataFrame:
    """Fit the pooled first-difference model with household controls and return all coefficients."""
    controls = model_panel.select("hh", "wave", *HOUSEHOLD_CONTROLS)
    regression_df = materialize(
        ranked_sample.filter("design = 'balanced'").join(controls, ["hh", "wave"])
    )
    regressors = ("d_lny", "d_avgc", *HOUSEHOLD_CONTROLS)
    fits = ols_robust(
        explode_by_ranking(regression_df), "d_lnc", regressors, list(_GRID_DIMENSIONS)
    )
    grid = complete_grid(
        fits, {**_GRID_DIMENSIONS, "term": (INTERCEPT, *regressors)}, counts=["n"]
    )
    return grid.select(*_GRID_DIMENSIONS, "term", "n", "coef", "se")


def fit_risk_sharing_by_district(sample: DataFrame, panel: DataFrame) -> DataFrame:
    """Fit the levels model with household fixed effects, grouped by first observed district."""
    with_district = panel.filter("district_code IS NOT NULL").groupBy("hh")
    first_districts = with_district.agg(
        *alias_columns(district_code="min_by(district_code, wave)")
    )
    regression_df = sample.filter(
        "design = 'unbalanced' AND subsample = 'nationwide'"
    ).join(first_districts, "hh")
    fits = panel_fe(regression_df, "lnc", ["avgc", "lny"], "hh", ["district_code"])
    return fits.groupBy(
        "district_code", "n", *alias_columns(households="entities")
    ).agg(
        *alias_columns(
            coef_income="max(coef) FILTER (WHERE term = 'lny')",
            coef_region="max(coef) FILTER (WHERE term = 'avgc')",
            se_income="max(se) FILTER (WHERE term = 'lny')",
        )
    )


def fit_risk_sharing_two_way(model_panel: DataFrame) -> DataFrame:
    """Estimate the consumption response to idiosyncratic income shocks.

    Uses household and district-by-wave fixed effects, so district-wide shocks are absorbed.
    """
    outcomes = ("lnc", "lncfood")
    regression_df = model_panel.select(
        "*", explode_cases(["outcome", "y"], dict(zip(outcomes, outcomes)))
    )
    district_wave = cell_label(["district_code", "wave"])
    fits = two_way_effects(regression_df, "y", "lny", "hh", district_wave, ["outcome"])
    return complete_grid(
        fits, {"outcome": outcomes}, counts=["n", "entities", "cells"]
    ).selectExpr(
        "outcome",
        "n",
        "entities AS households",
        "cells",
        "coef",
        "se",
        "ssr",
        "converged",
        "iterations",
    )


def fit_attrition_model(model_panel: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Fit a linear probability model of next-wave attrition per wave, with robust errors."""
    next_observed_wave = "lead(wave) OVER (PARTITION BY hh ORDER BY wave)"
    with_attrition = model_panel.selectExpr(
        "wave",
        *ATTRITION_TERMS,
        f"double(NOT {next_observed_wave} <=> {rules.next_wave}) AS missed",
    )
    at_risk = materialize(with_attrition.filter(f"{rules.next_wave} IS NOT NULL"))
    return ols_robust(at_risk, "missed", ATTRITION_TERMS, ["wave"])


def fit_control_regressions(model_panel: DataFrame) -> DataFrame:
    """Regress log consumption, food consumption and income on household controls, pooling waves."""
    outcomes = tuple(RESIDUAL_OUTCOMES.values())
    regression_df = model_panel.select(
        *HOUSEHOLD_CONTROLS,
        explode_cases(["outcome", "y"], dict(zip(outcomes, outcomes))),
    )
    fits = ols(regression_df, "y", HOUSEHOLD_CONTROLS, ["outcome"])
    return complete_grid(
        fits,
        {"outcome": outcomes, "term": (INTERCEPT, *HOUSEHOLD_CONTROLS)},
        counts=["n"],
    )


def compute_control_residuals(model_panel: DataFrame) -> DataFrame:
    """Return the residuals of the `fit_control_regressions` models per household and wave."""
    return residualize(model_panel, RESIDUAL_OUTCOMES, HOUSEHOLD_CONTROLS).select(
        "hh", "wave", *RESIDUAL_OUTCOMES
    )


def partial_out_controls(model_panel: DataFrame) -> DataFrame:
    """Replace the panel's log outcomes with residuals from regressions on household controls."""
    residuals = residualize(model_panel, RESIDUAL_OUTCOMES, HOUSEHOLD_CONTROLS)
    return with_columns(
        residuals,
        **{outcome: residual for residual, outcome in RESIDUAL_OUTCOMES.items()},
    ).drop(*RESIDUAL_OUTCOMES)
