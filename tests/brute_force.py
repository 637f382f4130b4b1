"""In-memory reference implementations of textbook formulas, used to verify the distributed code."""

from functools import cache
from types import SimpleNamespace

import numpy as np
import pandas as pd


def gini(values):
    x = np.sort(np.asarray(values, float))
    x = x - min(x[0], 0) + 1e-7
    return (2 * np.arange(1, len(x) + 1) - len(x) - 1) @ x / (len(x) * x.sum())


def dummies(*factors):
    return np.hstack(
        [pd.get_dummies(np.asarray(factor)).to_numpy(float) for factor in factors]
    )


def residuals(y, design):
    return y - design @ np.linalg.lstsq(design, y, rcond=1e-10)[0]


def least_squares(y, x):
    """Fit OLS with the intercept first. Return None if the model is saturated or rank deficient."""
    y, design = np.asarray(y, float), np.column_stack(
        [np.ones(len(y)), np.asarray(x, float)]
    )
    n, k = design.shape
    if n <= k or np.linalg.matrix_rank(design, rtol=1e-11) < k:
        return None
    pseudoinverse = np.linalg.pinv(design)
    resid = y - design @ (pseudoinverse @ y)
    ssr = resid @ resid
    return SimpleNamespace(
        coef=pseudoinverse @ y,
        classical=np.sqrt((pseudoinverse**2).sum(axis=1) * ssr / (n - k)),
        robust=np.sqrt(pseudoinverse**2 @ resid**2 * n / (n - k)),
        errors=resid,
        ssr=ssr,
        r2=1 - ssr / (y.var() * n) if np.ptp(y) else None,
    )


def fit_fixed_effects(y, x, entity, *other_factors):
    """Fit fixed effects using dummies, with uncorrected standard errors clustered by entity."""
    if len(y) == 0:
        return None
    effects = dummies(entity, *other_factors)
    x = np.asarray(x, float)
    y_within = residuals(np.asarray(y, float), effects)
    x_within = residuals(x, effects)
    if np.linalg.matrix_rank(x_within, tol=1e-9) < x.shape[1]:
        return None
    pseudoinverse = np.linalg.pinv(x_within)
    resid = y_within - x_within @ (pseudoinverse @ y_within)
    influence = (pseudoinverse * resid) @ dummies(entity)
    return SimpleNamespace(
        coef=pseudoinverse @ y_within,
        clustered=np.sqrt((influence**2).sum(axis=1)),
        ssr=resid @ resid,
    )


@cache
def t_critical(degrees):
    """Compute the two-sided 95% Student's t critical value by quadrature and bisection."""
    nodes, weights = np.polynomial.legendre.leggauss(400)

    def integrate_density(angle):
        return angle * (weights @ np.cos(angle * (nodes + 1) / 2) ** (degrees - 1))

    low = 0
    high = np.pi / 2
    target_mass = 0.95 * integrate_density(np.pi / 2)
    for _ in range(55):
        middle = (low + high) / 2
        low, high = (
            (middle, high) if integrate_density(middle) < target_mass else (low, middle)
        )
    return np.sqrt(degrees) * np.tan(low)


def estimation_sample(panel, waves):
    """Build estimation samples and quintiles from a panel with one row per household and wave."""
    households = panel.groupby("hh")
    designs = {
        "unbalanced": True,
        "balanced": households["wave"].transform("size") == waves,
    }
    urban_share = households["urban"].transform("mean")
    subsamples = {
        "nationwide": True,
        "rural": urban_share == 0,
        "urban": urban_share == 1,
    }
    subsets = []
    for design, in_design in designs.items():
        for subsample, in_subsample in subsamples.items():
            mask = (
                panel["lnc"].notna() & panel["lny"].notna() & in_design & in_subsample
            )
            subset = (
                panel[mask]
                .sort_values("wave")
                .assign(design=design, subsample=subsample)
            )
            subset["avgc"] = subset.groupby(["wave", "region"])["lnc"].transform("mean")
            for name in ("lnc", "lncfood", "lny", "avgc"):
                subset[f"d_{name}"] = subset.groupby("hh")[name].diff()
            for name in ("ctotal", "inctotal", "wtotal"):
                means = subset.groupby("hh")[name].transform("mean").round(6)
                edges = means.quantile([0.2, 0.4, 0.6, 0.8]).round(6)
                subset[f"rank_{name}"] = sum(means > edge for edge in edges).where(
                    means.notna()
                )
            subsets.append(subset)
    return pd.concat(subset for subset in subsets if len(subset))


def insurance_grid(panel, waves=5):
    """Estimate all 360 income coefficients by running each regression sequentially."""
    sample = estimation_sample(panel, waves)
    equations = {
        "diff": ["d_lnc", "d_lny", "d_avgc"],
        "level": ["lnc", "lny", "avgc"],
        "diff_food": ["d_lncfood", "d_lny", "d_avgc"],
        "level_food": ["lncfood", "lny", "avgc"],
    }
    models = [("balanced", equation, "fe") for equation in equations]
    models += [
        (*pair, "pooled") for pair in (("balanced", "diff"), ("balanced", "level"))
    ]
    models += [
        (*pair, "fe") for pair in (("unbalanced", "diff"), ("unbalanced", "level"))
    ]
    groups = pd.MultiIndex.from_product(
        [["nationwide", "rural", "urban"], ["ctotal", "inctotal", "wtotal"], range(5)]
    )
    rows = []
    for design, equation, estimator in models:
        valid = sample[sample["design"] == design].dropna(subset=equations[equation])
        for subsample, ranking, quintile in groups:
            mask = (valid["subsample"] == subsample) & (
                valid[f"rank_{ranking}"] == quintile
            )
            subset = valid[mask]
            cell = (design, equation, estimator, subsample, ranking, quintile)
            estimates = _income_coefficient(subset, equations[equation], estimator)
            rows.append((*cell, len(subset), subset["hh"].nunique(), 0, *estimates))
    keys = ["design", "equation", "estimator", "subsample", "ranking"]
    value_columns = ["quintile", "n", "households", "min_n", "coef", "se", "half_width"]
    grid = pd.DataFrame(rows, columns=keys + value_columns)
    return grid.assign(min_n=grid.groupby(keys)["n"].transform("min"))


def _income_coefficient(sample, variables, estimator):
    y = sample[variables[0]]
    x = sample[variables[1:]]
    n = len(sample)
    degrees = n - 2 - sample["hh"].nunique()
    if estimator == "pooled" and (fit := least_squares(y, x)):
        return fit.coef[1], fit.robust[1], fit.robust[1] * 1.959963984540054
    if (
        estimator == "fe"
        and degrees >= 1
        and (fit := fit_fixed_effects(y, x, sample["hh"]))
    ):
        se = fit.clustered[0] * np.sqrt(n / (n - 2))
        return fit.coef[0], se, se * t_critical(degrees)
    return np.nan, np.nan, np.nan


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]
