"""Tests comparing the regression jobs with NumPy reference fits on explicit design matrices."""

from itertools import pairwise

import numpy as np
import pandas as pd
import pytest

from hearthstat.plans import farms, land_valuation, risk_sharing
from tests import brute_force
from tests.support import assert_tables_equal

COVARIATES = [
    "age",
    "age_sq",
    "familysize",
    "region2",
    "region3",
    "region4",
    "female",
    "classeduc",
]
OUTCOMES = ["lnc", "lncfood", "lny"]


def assert_rows_equal(actual, expected):
    assert_tables_equal(
        actual, pd.DataFrame(expected, columns=actual.schema.names), tolerance=1e-7
    )


@pytest.fixture(scope="module")
def result_of(inputs):
    jobs = [
        risk_sharing.risk_sharing_grid,
        risk_sharing.risk_sharing_early_waves,
        risk_sharing.risk_sharing_on_residuals,
        risk_sharing.risk_sharing_with_controls,
        risk_sharing.risk_sharing_by_district,
        risk_sharing.panel_attrition_test,
        risk_sharing.household_trait_regressions,
        risk_sharing.household_trait_residuals,
        farms.crop_production_functions,
        land_valuation.hedonic_model_comparison,
        land_valuation.hedonic_coefficients,
        land_valuation.hedonic_coefficient_grid,
    ]
    with inputs.running(jobs) as wait_for_result:
        yield wait_for_result


@pytest.fixture(scope="module")
def panel(inputs):
    return inputs.pandas("companion_rows").merge(inputs.pandas("panel_model_variables"))


@pytest.fixture(scope="module")
def residuals(panel):
    def residualize(outcome):
        sample = panel.dropna(subset=[outcome, *COVARIATES])
        return pd.Series(
            brute_force.least_squares(sample[outcome], sample[COVARIATES]).errors,
            sample.index,
        )

    return panel.assign(**{outcome: residualize(outcome) for outcome in OUTCOMES})


@pytest.fixture(scope="module")
def priced_land(inputs):
    parcels = inputs.pandas("land_parcel_screening")
    return parcels[~parcels["outlier"] & parcels["p_acre"].notna()]


def test_grid(result_of, panel):
    expected = brute_force.insurance_grid(panel)
    assert expected["coef"].count() > 200
    assert_rows_equal(result_of(risk_sharing.risk_sharing_grid), expected)


def test_grid_reports_sample_sizes(inputs, result_of):
    result_of(risk_sharing.risk_sharing_grid)
    sizes = (
        inputs.stored("companion/sample_sizes").where("ranking = 'wtotal'").toPandas()
    )
    reported = sizes.groupby(["design", "subsample"])
    sample = inputs.pandas("risk_sharing_sample").groupby(["design", "subsample"])
    assert reported["row_count"].sum().to_dict() == sample.size().to_dict()
    assert (
        reported["sample_households"].max().to_dict()
        == sample["hh"].nunique().to_dict()
    )


def test_grid_on_early_waves(result_of, panel):
    expected = brute_force.insurance_grid(panel[panel["wave"] <= 2011], waves=3)
    assert_rows_equal(result_of(risk_sharing.risk_sharing_early_waves), expected)


def test_grid_on_residuals(result_of, residuals):
    expected = brute_force.insurance_grid(residuals)
    assert_rows_equal(result_of(risk_sharing.risk_sharing_on_residuals), expected)


def test_risk_sharing_with_controls(result_of, panel):
    terms = ["d_lny", "d_avgc", *COVARIATES]
    sample = brute_force.estimation_sample(panel, 5).dropna(subset=["d_lnc", *terms])
    expected = []
    for subsample in ("nationwide", "rural", "urban"):
        balanced_sample = sample[
            (sample["design"] == "balanced") & (sample["subsample"] == subsample)
        ]
        for ranking in ("ctotal", "inctotal", "wtotal"):
            for quintile in range(5):
                group = balanced_sample[balanced_sample[f"rank_{ranking}"] == quintile]
                fit = brute_force.least_squares(group["d_lnc"], group[terms])
                for i, term in enumerate(["intercept", *terms]):
                    estimates = (
                        (fit.coef[i], fit.robust[i]) if fit else (np.nan, np.nan)
                    )
                    expected.append(
                        (subsample, ranking, quintile, term, len(group), *estimates)
                    )
    assert_rows_equal(result_of(risk_sharing.risk_sharing_with_controls), expected)


def test_risk_sharing_by_district(result_of, panel):
    sample = brute_force.estimation_sample(panel, 5).dropna(subset="avgc")
    sample = sample[
        (sample["design"] == "unbalanced") & (sample["subsample"] == "nationwide")
    ]
    first_district_by_hh = (
        panel.sort_values("wave").groupby("hh")["district_code"].first()
    )
    expected = []
    for district, group in sample.groupby(sample["hh"].map(first_district_by_hh)):
        n = len(group)
        n_households = group["hh"].nunique()
        fit = brute_force.fit_fixed_effects(
            group["lnc"], group[["lny", "avgc"]], group["hh"]
        )
        estimates = [np.nan] * 3
        if fit and n - 2 - n_households >= 1:
            estimates = [*fit.coef, fit.clustered[0] * np.sqrt(n / (n - 2))]
        expected.append((district, n, n_households, *estimates))
    assert_rows_equal(result_of(risk_sharing.risk_sharing_by_district), expected)


def test_attrition(result_of, panel):
    terms = ["lnc", "lny", "lnw", "urban", "familysize", "age", "female"]
    expected = []
    for wave, next_wave in pairwise([2009, 2010, 2011, 2013, 2015]):
        sample = panel[panel["wave"] == wave].dropna(subset=terms)
        attrited = ~sample["hh"].isin(panel["hh"][panel["wave"] == next_wave])
        fit = brute_force.least_squares(attrited, sample[terms])
        for term, coef, se in zip(["intercept", *terms], fit.coef, fit.robust):
            expected.append(
                (wave, term, len(sample), fit.r2, coef, se, se * 1.959963984540054)
            )
    assert_rows_equal(result_of(risk_sharing.panel_attrition_test), expected)


def test_two_way_fixed_effects(regular):
    panel = regular.pandas("companion_rows").merge(
        regular.pandas("panel_model_variables")
    )
    expected = []
    for outcome in ("lnc", "lncfood"):
        sample = panel.dropna(subset=[outcome, "lny", "district_code"])
        district_waves = sample["district_code"] * 10_000 + sample["wave"]
        fit = brute_force.fit_fixed_effects(
            sample[outcome], sample[["lny"]], sample["hh"], district_waves
        )
        counts = (len(sample), sample["hh"].nunique(), district_waves.nunique())
        expected.append((outcome, *counts, fit.coef[0], fit.clustered[0], fit.ssr))
    assert_rows_equal(regular.run(risk_sharing.risk_sharing_two_way_effects), expected)
    assert regular.stored("companion/two_way_effects").where("converged").count() == 2


def test_trait_regressions(result_of, panel):
    expected = []
    for outcome in OUTCOMES:
        sample = panel.dropna(subset=[outcome, *COVARIATES])
        fit = brute_force.least_squares(sample[outcome], sample[COVARIATES])
        n = len(sample)
        deviance = n * (np.log(2 * np.pi * fit.ssr / n) + 1)
        adj_r2 = 1 - (1 - fit.r2) * (n - 1) / (n - 9)
        f_stat = fit.r2 / 8 / (1 - fit.r2) * (n - 9)
        fit_stats = (fit.r2, adj_r2, f_stat, deviance + 18, deviance + 9 * np.log(n))
        for term, coef, se in zip(["intercept", *COVARIATES], fit.coef, fit.classical):
            expected.append((outcome, term, n, coef, se, *fit_stats))
    assert_rows_equal(result_of(risk_sharing.household_trait_regressions), expected)


def test_trait_residuals(result_of, residuals):
    expected = residuals[["hh", "wave", *OUTCOMES]].itertuples(index=False, name=None)
    assert_rows_equal(result_of(risk_sharing.household_trait_residuals), expected)


def test_production_functions(inputs, result_of):
    factors = ["lnarea", "lnl", "lnm"]
    sample = inputs.pandas("plot_crop_panel").dropna(subset=["lny", *factors])
    expected = []
    for crop, group in sample.groupby("crop"):
        fit = brute_force.least_squares(group["lny"], group[factors])
        is_valid_fit = fit and fit.r2 is not None
        estimates = (
            (*fit.coef[1:], *fit.robust[1:], fit.r2) if is_valid_fit else [np.nan] * 7
        )
        expected.append((crop, len(group), *estimates))
    assert_rows_equal(result_of(farms.crop_production_functions), expected)


def test_hedonic_comparison(result_of, priced_land):
    actual = result_of(land_valuation.hedonic_model_comparison).to_pylist()
    assert len({(row["wave"], row["factors"]) for row in actual}) == 30
    for wave, model_spec, *metrics in map(dict.values, actual):
        factors = model_spec.split("+")
        sample = priced_land[priced_land["wave"] == wave].dropna(subset=factors)
        design = brute_force.dummies(*(sample[name] for name in factors))
        price = sample["p_acre"]
        n, k = len(sample), np.linalg.matrix_rank(design)
        unexplained = brute_force.residuals(price, design).var() / price.var()
        fit_stats = (
            [1 - unexplained, 1 - unexplained * (n - 1) / (n - k)]
            if n > k
            else [None, None]
        )
        assert metrics == pytest.approx([n, k, *fit_stats], abs=1e-9), (
            wave,
            model_spec,
        )


def fit_hedonic_model(priced_land, wave, factors):
    sample = priced_land[priced_land["wave"] == wave].dropna(subset=factors)
    levels = sample[factors].astype(
        dict.fromkeys({*factors} - {"county", "district"}, int)
    )
    design = pd.get_dummies(levels, columns=factors, drop_first=True, prefix_sep="=")
    fit = brute_force.least_squares(sample["p_acre"], design)
    return [
        (
            *term.split("="),
            len(sample),
            *((fit.coef[i], fit.robust[i]) if fit else (np.nan, np.nan)),
        )
        for i, term in enumerate(["intercept=all", *design])
    ]


def test_hedonic_coefficients(result_of, priced_land):
    factors = "county quality distance tenure water_source topography usage_a certificate".split()
    expected = fit_hedonic_model(priced_land, 2010, factors)
    assert_rows_equal(result_of(land_valuation.hedonic_coefficients), expected)


def test_hedonic_coefficient_grid(result_of, priced_land):
    models = result_of(land_valuation.hedonic_model_comparison).select(
        ["wave", "factors"]
    )
    expected = [
        (wave, model_spec, *row)
        for wave, model_spec in map(dict.values, models.to_pylist())
        for row in fit_hedonic_model(priced_land, wave, model_spec.split("+"))
    ]
    assert_rows_equal(result_of(land_valuation.hedonic_coefficient_grid), expected)
