"""Tests for exact quantiles, computed directly and by iterative bracketing."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthstat.operators import quantiles
from hearthstat.operators.quantiles import Quantile, median, summarize
from tests.support import create_df, rows

PROBABILITIES = (0, 0.01, 0.2, 0.5, 0.975, 1)
RNG = np.random.default_rng(0)
DISTRIBUTIONS = {
    "long tail": RNG.lognormal(0, 6, 3000),
    "mostly zero": np.append(np.zeros(2000), RNG.normal(size=500)),
    "narrow with far outliers": np.append(1e9 + RNG.random(2000) * 1e-3, [-1e18, 1e18]),
    "gap at the median": np.append(RNG.random(500), 1e6 + RNG.random(500)),
    "neighbouring doubles": np.repeat([1.0, np.nextafter(1.0, 2)], 50),
    "constant": np.full(100, -7.5),
    "single": np.array([3.0]),
}


def build_quantile_specs(column):
    return {f"q{i}": Quantile(column, p) for i, p in enumerate(PROBABILITIES)}


def edge_case_groups(spark):
    data = [(name, x) for name, values in DISTRIBUTIONS.items() for x in values]
    return create_df(spark, "name string, x double", data)


def test_quantiles_interpolate_linearly(either):
    df = create_df(either, "x double", [10, 2, None, 1, 4])
    aggregates = {
        "low": Quantile("x", 0.2),
        "mid": median("x"),
        "top": Quantile("x", 0.99),
    }
    assert rows(summarize(df, [], aggregates)) == [pytest.approx((1.6, 3, 9.82))]


def test_edge_case_distributions_match_numpy(either):
    actual = rows(
        summarize(edge_case_groups(either), ["name"], build_quantile_specs("x"))
    )
    assert len(actual) == len(DISTRIBUTIONS)
    for name, *values in actual:
        assert values == pytest.approx(
            np.quantile(DISTRIBUTIONS[name], PROBABILITIES), rel=1e-14
        )


def test_distinct_values_per_bracket_stay_within_task_limit(cramped):
    brackets_df = quantiles._compute_brackets(
        edge_case_groups(cramped), ["name"], {"x": PROBABILITIES}, "1"
    )
    assert brackets_df.count() == 5
    for name, *bounds in brackets_df.collect():
        values = DISTRIBUTIONS[name]
        for low, high in zip(bounds[::2], bounds[1::2]):
            assert len(set(values[(low <= values) & (values <= high)])) <= 3


def test_null_keys_are_dropped_and_other_aggregates_use_original_values(either):
    data = [(1, x) for x in range(10)] + [(2, None), (None, 5)]
    aggregates = {"mid": median("x"), "top": "max(x)", "n": "count(*)"}
    actual = rows(summarize(create_df(either, "k int, x int", data), ["k"], aggregates))
    assert actual == [(1, 4.5, 9, 10), (2, None, None, 1)]


def test_quantiles_support_frequency_weights(either):
    values = np.arange(40.0) ** 2
    weights = np.arange(40) % 7 + 1
    df = create_df(either, "x double, n long", zip(values, weights))
    actual = rows(summarize(df, [], build_quantile_specs("x"), copies="n"))
    assert actual == [
        pytest.approx(np.quantile(np.repeat(values, weights), PROBABILITIES))
    ]


def test_bracketing_rejects_infinite_values(cramped):
    with pytest.raises(Exception, match="finite"):
        summarize(
            create_df(cramped, "x double", [1, 2, 3, 4, math.inf]),
            [],
            {"mid": median("x")},
        )


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.floats(-1e12, 1e12) | st.sampled_from([0.0, 1.0]), min_size=1, max_size=60
    )
)
def test_bracketing_matches_direct_computation(spark, cramped, values):
    direct, bracketed = (
        rows(
            summarize(
                create_df(session, "x double", values), [], build_quantile_specs("x")
            )
        )
        for session in (spark, cramped)
    )
    assert bracketed == direct
