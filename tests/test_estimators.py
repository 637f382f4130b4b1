"""Tests for the estimators on small inputs with known results and on degenerate inputs."""

import numpy as np
import pandas as pd
import pytest

from hearthstat.estimation import categorical, matrices, two_way
from hearthstat.estimation.fixed_effects import panel_fe
from hearthstat.estimation.least_squares import ols, ols_robust, residualize
from hearthstat.estimation.prediction import LogLinearModel
from hearthstat.estimation.two_way import ConvergenceError, two_way_effects
from hearthstat.runtime import MAX_GROUP_ROWS, materialize
from tests import brute_force
from tests.support import approx_row, collect_column, create_df, rows, session_with

REGRESSION_ROWS = list(zip([1, 2, 3, 4, 5, None], [2, 4, 5, 4, 5, 9]))
NESTED_GROUP_ROWS = list(
    zip([*"aabbcc", None], [1, 1, 1, 1, 2, 2, 2], [1, 3, 5, 7, 4, 4, 9])
)
PANEL_ROWS = list(zip([1, 1, 1, 2, 2, 2], [1, 2, 3] * 2, [2, 4, 7, 5, 6, 7]))


def test_ols_matches_known_estimates(spark):
    df = create_df(spark, "x double, y double", REGRESSION_ROWS)
    intercept, slope = rows(ols(df, "y", ["x"]), "term", "n", "coef", "se", "r2")
    assert intercept[:3] == pytest.approx(("intercept", 5, 2.2))
    assert slope == pytest.approx(("x", 5, 0.6, 0.282843, 0.6), abs=1e-6)
    robust = ols_robust(df, "y", ["x"]).where("term = 'x'")
    assert rows(robust, "coef", "se") == [pytest.approx((0.6, 0.239444), abs=1e-6)]
    residuals = collect_column(residualize(df, {"u": "y"}, ["x"]), "u", order="x")
    assert residuals == pytest.approx([None, -0.8, 0.6, 1.0, -0.6, -0.2])


@pytest.mark.parametrize("estimator", [ols, ols_robust])
def test_ols_is_null_for_unidentified_groups_and_stable_with_large_offset(
    either, estimator
):
    a, b, y = np.random.default_rng(2).normal(size=(3, 12)).round(3)
    groups = {
        "collinear": (a, 0.1 * a + 0.7, y),
        "constant": (a, np.full(12, 0.1), y),
        "offset": (a + 1e7, b, y),
        "short": (a[:3], b[:3], y[:3]),
    }
    values = [(name, *row) for name, columns in groups.items() for row in zip(*columns)]
    df = create_df(either, "g string, a double, b double, y double", values)
    actual = collect_column(
        estimator(df, "y", ["a", "b"], ["g"]).where("term = 'a'"), "coef", order="g"
    )
    expected = brute_force.least_squares(y, np.column_stack([a, b])).coef[1]
    assert actual == approx_row([None, None, expected, None], 1e-7)


def test_fixed_effects_match_known_estimates(spark):
    df = create_df(spark, "hh int, x double, y double", PANEL_ROWS)
    uncorrected, corrected = (
        rows(
            panel_fe(df, "y", ["x"], "hh", small_sample=flag),
            "n",
            "entities",
            "coef",
            "se",
        )
        for flag in (False, True)
    )
    assert uncorrected == [pytest.approx((6, 2, 1.75, 0.530330), abs=1e-6)]
    assert corrected == [pytest.approx((6, 2, 1.75, 0.580948), abs=1e-6)]


def test_fixed_effects_absorb_time_invariant_terms(spark):
    df = create_df(spark, "hh int, x double, y double", PANEL_ROWS)
    shifted = df.selectExpr(
        "hh", "x + 1000 * hh AS x", "y - 77 * hh AS y", "0.1D * hh AS fixed"
    )
    assert rows(panel_fe(shifted, "y", ["x"], "hh"), "coef") == [pytest.approx((1.75,))]
    assert (
        rows(panel_fe(shifted, "y", ["x", "fixed"], "hh"), "coef", "se")
        == [(None, None)] * 2
    )


def test_two_way_effects_match_dummy_variable_regression(either):
    rng = np.random.default_rng(4)
    panel = pd.DataFrame(
        {"hh": np.repeat(range(12), 3), "place": rng.integers(0, 4, 36)}
    )
    panel.loc[len(panel)] = (99, 9)
    panel = panel.assign(x=rng.normal(size=37), y=rng.normal(size=37), g="free")
    collinear = panel.assign(
        x=0.3 * panel["hh"] + np.sqrt(panel["place"]), g="explained"
    )
    df = either.createDataFrame(pd.concat([panel, collinear]))
    fits = two_way_effects(df, "y", "x", "hh", "place", ["g"])
    columns = ["g", "n", "entities", "cells", "converged", "coef", "se", "ssr"]
    fit = brute_force.fit_fixed_effects(
        panel["y"], panel[["x"]], panel["hh"], panel["place"]
    )
    assert rows(fits, *columns) == [
        ("explained", 37, 13, 5, True, None, None, None),
        approx_row(
            ("free", 37, 13, 5, True, fit.coef[0], fit.clustered[0], fit.ssr), 1e-9
        ),
    ]
    with pytest.raises(ConvergenceError):
        two_way_effects(
            df.where("g = 'free'"), "y", "x", "hh", "place", max_iterations=1
        )


def test_two_way_effects_handle_skewed_entities_and_materialize_once_per_iteration(
    spark, monkeypatch
):
    rng, calls = np.random.default_rng(5), []
    households = np.repeat(range(11), [500, *[3] * 10])
    panel = pd.DataFrame({"hh": households, "place": rng.integers(0, 6, 530)})
    panel = panel.assign(x=rng.normal(size=530), y=rng.normal(size=530))
    monkeypatch.setattr(
        two_way, "materialize", lambda df: calls.append(df) or materialize(df)
    )
    panel_df = session_with(spark, {MAX_GROUP_ROWS: 10}).createDataFrame(panel)
    actual = two_way_effects(panel_df, "y", "x", "hh", "place").first()
    fit = brute_force.fit_fixed_effects(
        panel["y"], panel[["x"]], panel["hh"], panel["place"]
    )
    assert (actual.coef, actual.se) == pytest.approx((fit.coef[0], fit.clustered[0]))
    assert sum("response" in df.columns for df in calls) == actual.iterations + 1 > 2


def test_two_way_iteration_shuffles_cell_sums_but_not_entity_cell_links(
    spark, monkeypatch, capsys
):
    def explain_and_materialize(df):
        if "response" in df.columns:
            df.explain()
        return materialize(df)

    rng = np.random.default_rng(6)
    panel = pd.DataFrame(
        {"hh": np.repeat(range(20), 3), "place": rng.integers(0, 3, 60)}
    )
    panel = panel.assign(x=rng.normal(size=60), y=rng.normal(size=60))
    monkeypatch.setattr(two_way, "materialize", explain_and_materialize)
    settings = {MAX_GROUP_ROWS: 3, "spark.sql.autoBroadcastJoinThreshold": -1}
    two_way_effects(
        session_with(spark, settings).createDataFrame(panel), "y", "x", "hh", "place"
    )
    shuffles = [
        line for line in capsys.readouterr().out.splitlines() if "Exchange hash" in line
    ]
    assert shuffles and not any("route" in line for line in shuffles)
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_compare_factor_models_counts_collinear_levels_once(spark):
    df = create_df(spark, "county string, zone int, y double", NESTED_GROUP_ROWS)
    models = {("county", "zone"): "true", ("zone",): "y = 4"}
    assert rows(categorical.compare_factor_models(df, "y", models)) == [
        pytest.approx(("county+zone", 6, 3, 0.8, 2 / 3)),
        ("zone", 2, 1, None, None),
    ]


def test_ols_categorical_handles_single_factor_collinearity_and_empty_input(spark):
    df = create_df(spark, "county string, zone int, y double", NESTED_GROUP_ROWS)
    assert rows(categorical.ols_categorical(df, "y", ["county"])) == [
        pytest.approx(("county", "b", 6, 4, np.sqrt(2))),
        pytest.approx(("county", "c", 6, 2, 1)),
        pytest.approx(("intercept", "all", 6, 2, 1)),
    ]
    collinear = categorical.ols_categorical(df, "y", ["county", "zone"])
    assert rows(collinear, "coef", "se") == [(None, None)] * 4
    empty = categorical.ols_categorical(df.limit(0), "y", ["county"])
    assert rows(empty) == [("intercept", "all", 0, None, None)]


def test_compare_factor_models_handles_high_cardinality_and_large_outcome_mean(spark):
    df = spark.range(20_000).selectExpr(
        "id % 3 AS a", "id div 4 AS b", "hash(id) / 1e9 + id % 3 y"
    )
    shifted = df.selectExpr("*", "explode(array(0, 1e9)) AS shift")
    fits = categorical.compare_factor_models(
        shifted.selectExpr("a", "b", "shift", "y + shift AS y"),
        "y",
        {("a", "b"): "true"},
        ["shift"],
    )
    pdf = pd.get_dummies(df.toPandas(), columns=["a"], drop_first=True, dtype=float)
    within = pdf.drop(columns="b") - pdf.groupby("b").transform("mean")
    r2 = (
        1
        - np.linalg.lstsq(within[["a_1", "a_2"]], within["y"])[1][0]
        / pdf["y"].var()
        / 19_999
    )
    assert (
        rows(fits, "n", "k", "r2") == [pytest.approx((20_000, 5002, r2), rel=1e-7)] * 2
    )


def test_ols_categorical_is_independent_of_tile_count(spark, monkeypatch):
    monkeypatch.setattr(matrices, "TILE", 6)
    rng = np.random.default_rng(6)
    levels = pd.DataFrame(
        {name: rng.integers(0, n, 400) for name, n in zip("abc", (8, 12, 6))}
    )
    y = rng.normal(size=400)
    design = pd.get_dummies(levels, columns=[*"abc"], drop_first=True)
    fit = brute_force.least_squares(y, design)
    terms = [("intercept", "all"), *(tuple(term.split("_")) for term in design)]
    actual = categorical.ols_categorical(
        spark.createDataFrame(levels.assign(y=y)), "y", [*"abc"]
    )
    expected = sorted(
        (*term, 400, *stats) for term, *stats in zip(terms, fit.coef, fit.robust)
    )
    assert rows(actual) == [approx_row(row, 1e-8) for row in expected]


def test_log_linear_model_shrinks_every_level_of_high_cardinality_factor(
    spark, tmp_path
):
    df = spark.range(300_000).selectExpr(
        "id AS place", "exp(5 + if(id % 2 = 0, 3, -3)) AS y"
    )
    model = LogLinearModel("y", ["place"], shrinkage=2.0)
    predicted = model.fit_and_predict(df, df, str(tmp_path / "model"), "guess")
    prediction_counts = (
        predicted.selectExpr("place % 2 AS odd", "round(ln(guess), 6) AS log")
        .groupBy(1, 2)
        .count()
    )
    assert rows(prediction_counts) == [(0, 6, 150_000), (1, 4, 150_000)]


def test_ridge_fit_matches_closed_form_solution(spark, tmp_path):
    rng = np.random.default_rng(7)
    pdf = pd.DataFrame({"a": rng.integers(0, 9, 80), "b": rng.integers(0, 3, 80)})
    pdf = pdf.assign(x=rng.normal(size=80), y=rng.lognormal(size=80), row_id=range(80))
    design = (
        pd.get_dummies(pdf[[*"abx"]], columns=[*"ab"], dtype=float)
        .assign(one=1.0)
        .to_numpy()
    )
    penalty = np.diag([2.0] * (design.shape[1] - 1) + [0.0])
    coefficients = np.linalg.solve(
        design.T @ design + penalty, design.T @ np.log(pdf["y"])
    )
    df = spark.createDataFrame(pdf)
    model = LogLinearModel("y", ["a", "b"], ["x"])
    predicted = model.fit_and_predict(df, df, str(tmp_path / "model"), "guess")
    assert collect_column(predicted, "guess") == pytest.approx(
        np.exp(design @ coefficients)
    )
