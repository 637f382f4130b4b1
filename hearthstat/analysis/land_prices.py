"""Hedonic land price models and validation of imputed prices."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from hearthstat.estimation.categorical import (
    compare_factor_models,
    fit_factor_models,
    ols_categorical,
    with_empty_models,
)
from hearthstat.functions.expressions import explode_cases, is_in
from hearthstat.measures.land import (
    VALID_PRICE_PREDICATE,
    impute_prices_by_forward_fill,
    price_growth_expr,
)
from hearthstat.operators.relational import complete_grid, constant_table
from hearthstat.operators.statistics import compare_pairs
from hearthstat.rules import STANDARD, Rules
from hearthstat.runtime import materialize

Factors = tuple[str, ...]

# The base wave supplies land prices for all later waves; the earlier test wave validates them.
BASE_WAVE, TEST_WAVE = 2010, 2009
FULL_MODEL = (
    "county",
    "quality",
    "distance",
    "tenure",
    "water_source",
    "topography",
    "usage_a",
    "certificate",
)
_SINGLE_FACTORS = (
    "county",
    "district",
    "distance",
    "tenure",
    "usage_a",
    "quality",
    "water_source",
    "topography",
)
CANDIDATE_MODELS: dict[int, list[Factors]] = {
    TEST_WAVE: [
        *((factor,) for factor in (*_SINGLE_FACTORS, "usage_b")),
        ("county", "quality"),
        ("county", "tenure"),
        ("county", "water_source"),
        ("county", "topography", "quality"),
        ("county", "topography", "quality", "usage_b"),
        ("county", "quality", "usage_b", "tenure", "topography", "certificate"),
    ],
    BASE_WAVE: [
        *((factor,) for factor in _SINGLE_FACTORS),
        *(FULL_MODEL[:size] for size in range(2, len(FULL_MODEL) + 1)),
    ],
}


def compare_hedonic_models(
    screened_parcels: DataFrame,
    models: Mapping[int, Sequence[Factors]] = CANDIDATE_MODELS,
) -> DataFrame:
    """Compare each wave's candidate models by the share of price-per-acre variance explained."""
    valid_parcels = screened_parcels.filter(VALID_PRICE_PREDICATE)
    wave_filters = _build_wave_filters(models)
    fits = compare_factor_models(valid_parcels, "p_acre", wave_filters, ["wave"])
    return complete_grid(
        fits, {("wave", "factors"): _list_wave_models(models)}, counts=["n", "k"]
    )


def fit_hedonic_grid(
    screened_parcels: DataFrame,
    models: Mapping[int, Sequence[Factors]] = CANDIDATE_MODELS,
) -> DataFrame:
    """Fit each wave's candidate models and return all coefficients with robust standard errors."""
    valid_parcels = screened_parcels.filter(VALID_PRICE_PREDICATE)
    wave_filters = _build_wave_filters(models)
    expected_models = constant_table(
        screened_parcels.sparkSession, ["wave", "factors"], _list_wave_models(models)
    )
    return with_empty_models(
        fit_factor_models(valid_parcels, "p_acre", wave_filters, ["wave"]),
        expected_models,
    )


def _build_wave_filters(models: Mapping[int, Sequence[Factors]]) -> dict[Factors, str]:
    return {
        factors: is_in("wave", [wave for wave in models if factors in models[wave]])
        for candidates in models.values()
        for factors in candidates
    }


def _list_wave_models(models: Mapping[int, Sequence[Factors]]) -> list[tuple[int, str]]:
    return [(wave, "+".join(factors)) for wave in models for factors in models[wave]]


def fit_hedonic_model(
    screened_parcels: DataFrame, wave: int = BASE_WAVE, factors: Factors = FULL_MODEL
) -> DataFrame:
    """Regress price per acre on county and parcel attributes for a single wave."""
    return ols_categorical(
        screened_parcels.filter(f"wave = {wave} AND {VALID_PRICE_PREDICATE}"),
        "p_acre",
        factors,
    )


def validate_imputation(
    screened_parcels: DataFrame, prices: DataFrame, rules: Rules = STANDARD
) -> DataFrame:
    """Compare imputed and reported land prices and values.

    In-sample trials use the same wave's medians; the out-of-sample trial uses the base wave's.
    """
    trials = [(f"{wave}_in", wave, wave) for wave in (TEST_WAVE, BASE_WAVE)]
    trials.append((f"{TEST_WAVE}_out", TEST_WAVE, BASE_WAVE))
    trials_df = constant_table(
        screened_parcels.sparkSession, ["trial", "wave", "price_wave"], trials
    )
    imputed = impute_prices_by_forward_fill(
        screened_parcels.filter("NOT outlier").join(trials_df, "wave"), prices, rules
    )
    price_expr = f"price_hat * {price_growth_expr(rules)}"
    measures = {
        "price": ("p_acre", price_expr),
        "value": ("sell_value", f"land_size * ({price_expr})"),
    }
    pairs = materialize(
        imputed.select("trial", explode_cases(["measure", "stated", "found"], measures))
    )
    comparison = compare_pairs(
        pairs, {"reported": "stated", "imputed": "found"}, ["trial", "measure"]
    )
    dimensions = {"trial": [name for name, _, _ in trials], "measure": measures}
    leading_cols = ["trial", "measure", "n", "correlation"]
    return complete_grid(comparison, dimensions, ["n"]).selectExpr(
        *leading_cols, f"* EXCEPT ({', '.join(leading_cols)})"
    )
