"""Tests that sketches meet their error bounds and models beat baselines on held-out waves."""

import os

import numpy as np
import pytest

from hearthstat.analysis import imputation, inequality, sketches
from hearthstat.measures.panels import deduplicate_panel
from hearthstat.plans import (
    audits,
    distributions,
    land_valuation,
    pricing,
    risk_sharing,
)
from hearthstat.sources.tables import read_table
from tests import brute_force
from tests.support import InputDataset, assert_tables_equal, create_df, rows

TOTALS_SCHEMA = "wave int, ctotal double, inctotal double, wtotal double"


@pytest.fixture(scope="module")
def large(spark, tmp_path_factory):
    input_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    return InputDataset(spark, input_dir, str(tmp_path_factory.mktemp("large-output")))


def group_values(pdf, keys, column):
    return {
        key: group.to_numpy()
        for key, group in pdf.dropna(subset=column).groupby(keys)[column]
    }


def top_share(values):
    shifted = np.sort(values - min(values.min(), 0) + 1e-7)
    return shifted[-int(np.ceil(len(values) / 10)) :].sum() / shifted.sum()


def bootstrap_gini_std_error(values):
    shifted = values - min(values.min(), 0)
    resamples = np.random.default_rng(1).choice(shifted, (1000, len(values)))
    return np.std([brute_force.gini(resample) for resample in resamples])


def log_rmse(actual, predicted):
    return np.sqrt(np.mean(np.log(actual / predicted) ** 2))


def test_approx_trim_bounds_rank_error_is_within_tolerance(large):
    values = group_values(
        large.pandas("consumption"), ["wave", "basket"], "purch_value"
    )
    actual = large.run(audits.approx_trim_bounds).collect()
    assert len(actual) == 6 * len(values)
    for wave, basket, permille, n, bound in actual:
        group = values[wave, basket]
        assert n == len(group)
        assert (group < bound).sum() <= (permille + 1) / 1000 * n + 1
        assert (group <= bound).sum() >= (permille - 1) / 1000 * n - 1


def test_approx_consumer_prices_rank_error_is_within_one_percent(inputs):
    food = inputs.pandas("food_in_kg").merge(
        inputs.pandas("household_geography"), how="left"
    )
    food = food.assign(
        nation="all", region=food["price_region"].astype("Int64").astype("string")
    )
    levels = ("nation", "region", "district", "county")
    groups = {
        level: group_values(food, ["wave", "code", level], "price") for level in levels
    }
    actual = inputs.run(pricing.approx_consumer_prices).collect()
    assert len(actual) == sum(map(len, groups.values()))
    for wave, code, level, place, price, reports in actual:
        diffs = groups[level][wave, code, place] - price
        assert reports == len(diffs)
        tolerance = 1e-9 * abs(price)
        assert (
            max((diffs < -tolerance).sum(), (diffs > tolerance).sum()) <= 0.51 * reports
        )


def test_approx_item_reach_is_within_five_percent(large):
    exact = large.db.sql(
        """SELECT basket, code, coalesce(wave::VARCHAR, 'all'), count(*), count(DISTINCT (wave, hh))
        FROM consumption WHERE code IS NOT NULL GROUP BY basket, code, ROLLUP (wave) ORDER BY ALL"""
    ).fetchall()
    actual = rows(large.run(audits.approx_item_reach))
    assert [row[:4] for row in actual] == [row[:4] for row in exact]
    assert [row[4] for row in actual] == pytest.approx(
        [row[4] for row in exact], rel=0.05, abs=2
    )


def test_approx_gini_matches_reference(inputs):
    values = group_values(inputs.pandas("companion_totals"), ["wave", "measure"], "x")
    actual = inputs.run(distributions.approx_gini).collect()
    assert len(actual) == len(values)
    for wave, measure, *stats in actual:
        group = values[wave, measure]
        expected = [len(group), brute_force.gini(group), top_share(group)]
        assert stats == pytest.approx(expected, abs=0.0025)


def test_approx_gini_handles_zeros_negatives_and_outliers(spark):
    columns = {
        "ctotal": np.zeros(40),
        "inctotal": -1e6 + np.arange(40.0),
        "wtotal": np.append(np.ones(39), 1e12),
    }
    panel = create_df(
        spark, TOTALS_SCHEMA, [(2009, *row) for row in zip(*columns.values())]
    )
    for row in sketches.approx_gini(panel).collect():
        expected = [
            brute_force.gini(columns[row.measure]),
            top_share(columns[row.measure]),
        ]
        assert [row.gini, row.top_share] == pytest.approx(expected, abs=0.0025)


def test_bootstrap_std_error_matches_reference(regular):
    values = group_values(regular.pandas("companion_totals"), ["wave", "measure"], "x")
    actual = regular.run(distributions.gini_bootstrap_errors).collect()
    assert len(actual) == len(values)
    for wave, measure, n, gini, se in actual:
        group = values[wave, measure]
        assert (n, gini) == pytest.approx(
            (len(group), brute_force.gini(group)), abs=1e-12
        )
        assert se == pytest.approx(bootstrap_gini_std_error(group), rel=0.15)


def test_bootstrap_std_error_handles_outliers_and_ignores_row_order(spark, cramped):
    rng = np.random.default_rng(3)
    columns = [
        np.append(rng.lognormal(size=299), 1e5),
        1e6 + rng.random(300),
        np.ones(300),
    ]
    records = [(2009, *row) for row in zip(*columns)]
    forward, backward = (
        rows(
            inequality.compute_gini_with_bootstrap_se(
                create_df(session, TOTALS_SCHEMA, ordered)
            ),
            "measure",
            "se",
        )
        for session, ordered in ((spark, records), (cramped, records[::-1]))
    )
    assert forward == backward
    expected = [bootstrap_gini_std_error(values) for values in columns]
    assert [se for _, se in forward] == pytest.approx(expected, rel=0.15, abs=1e-15)


@pytest.mark.parametrize(("size", "at_most"), [("regular", 1.0), ("large", 0.95)])
def test_land_model_beats_county_mean_baseline_on_held_out_wave(request, size, at_most):
    inputs = request.getfixturevalue(size)
    predicted = inputs.run(land_valuation.land_price_model).toPandas()
    parcels = inputs.pandas("land_parcel_screening")
    assert sorted(predicted["row_id"]) == sorted(
        parcels["row_id"][parcels["wave"] != 2010]
    )
    assert np.isfinite(np.log(predicted["price_hat"])).all()

    labeled = parcels[~parcels["outlier"] & (parcels["p_acre"] > 0)]
    train = labeled.query("wave == 2010")
    test = labeled.query("wave == 2009").merge(predicted)
    log_y = np.log(train["p_acre"])
    baseline = (
        test["county"].map(log_y.groupby(train["county"]).mean()).fillna(log_y.mean())
    )
    actual = test["p_acre"] * 0.77845969 / 0.709890102
    errors = log_rmse(actual, test["price_hat"]), log_rmse(actual, np.exp(baseline))
    assert errors[0] <= at_most * errors[1]
    assert rows(inputs.stored("land_price_errors")) == [
        pytest.approx((len(test), *errors))
    ]


def test_consumption_model_beats_mean_baseline_on_last_wave(regular):
    predicted = regular.run(risk_sharing.consumption_gap_model).toPandas()
    panel = regular.pandas("companion_rows")
    last_wave = panel[panel["wave"] == 2015].merge(
        predicted, how="left", validate="1:1"
    )
    assert np.isfinite(np.log(last_wave["ctotal_hat"])).all()
    assert (last_wave["is_gap"] == last_wave["ctotal"].isna()).all()

    train = panel.query("wave < 2015 and ctotal > 0")
    test = last_wave.query("ctotal > 0")
    baseline = np.exp(np.log(train["ctotal"]).mean())
    errors = log_rmse(test["ctotal"], test["ctotal_hat"]), log_rmse(
        test["ctotal"], baseline
    )
    assert errors[0] <= 0.7 * errors[1]
    report = regular.stored("companion/consumption_errors")
    assert rows(report) == [pytest.approx((len(test), *errors))]


def test_consumption_model_has_no_target_leakage_from_last_wave(
    spark, small_dir, tmp_path
):
    panel = deduplicate_panel(read_table(spark, small_dir, "companion_panel"))
    modified = panel.selectExpr(
        "* EXCEPT (ctotal)", "if(wave = 2015, 1D, ctotal) AS ctotal"
    )
    first, second = (
        imputation.predict_consumption(df, str(tmp_path / name)).select(
            "hh", "ctotal_hat"
        )
        for name, df in {"first": panel, "second": modified}.items()
    )
    assert_tables_equal(first, second)


def test_predictions_are_null_without_training_rows(spark, small_dir, tmp_path):
    panel = deduplicate_panel(read_table(spark, small_dir, "companion_panel")).where(
        "wave = 2015"
    )
    predicted = imputation.predict_consumption(panel, str(tmp_path / "model"))
    assert set(rows(predicted, "ctotal_hat")) == {(None,)}
