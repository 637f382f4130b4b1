"""Tests for descriptive statistics and variables derived from group statistics."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthstat.operators import statistics, variables
from tests import brute_force
from tests.support import collect_column, create_df, rows


def compute_gini(spark, values, **kwargs):
    return statistics.gini(create_df(spark, "x double", values), "x", **kwargs).first()[
        "gini"
    ]


def create_df_with_row_ids(spark, values):
    return create_df(spark, "row_id long, x double", list(enumerate(values)))


def test_gini_matches_known_values(either):
    assert compute_gini(either, [4, 1, None, 3, 2]) == pytest.approx(0.25)
    assert compute_gini(either, [0, 0, 0, 0]) == compute_gini(either, [-0.1] * 7) == 0
    assert compute_gini(either, [None]) is None


def test_gini_shifts_negative_minimum_to_zero_by_default(spark):
    assert compute_gini(spark, [-1, 2, 5]) == pytest.approx(4 / 9)
    assert compute_gini(spark, [-1, 2, 5], negatives="add_min") == pytest.approx(4 / 3)


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(-5, 30), min_size=1, max_size=80))
def test_gini_with_ties_matches_reference_implementation(cramped, values):
    actual = compute_gini(cramped, values)
    assert 0 <= actual < 1
    assert actual == pytest.approx(brute_force.gini(values), abs=1e-12)


def test_distribution_profile_includes_all_null_column(either):
    df = create_df(either, "a double, b double", [(x, None) for x in (1, 2, 3, 4)])
    profile_a, profile_b = rows(
        statistics.distribution_profile(df, ["a", "b"], percentiles={"p25": 0.25})
    )
    assert profile_a == pytest.approx(
        ("a", 4, 2.5, np.std([1, 2, 3, 4], ddof=1), 1, 1.75, 4, 0.25)
    )
    assert profile_b == ("b", 0, *[None] * 6)


def test_value_counts_sorts_by_descending_frequency(spark):
    counts_df = statistics.value_counts(
        create_df(spark, "x string", ["a", "b", None, "b", None]), "x"
    )
    assert list(map(tuple, counts_df.collect())) == [("b", 2), ("a", 1)]


def test_corr_matrix_uses_pairwise_complete_observations(spark):
    df = create_df(spark, "a int, b int, c int", [(1, 2, None), (2, 4, 9), (3, 6, 1)])
    actual = {row[:2]: row[2:] for row in rows(statistics.corr_matrix(df, list("abc")))}
    assert len(actual) == 9
    assert actual["a", "b"] == pytest.approx((3, 1))
    assert actual["c", "a"] == actual["a", "c"] == pytest.approx((2, -1))


def test_summarize_missing_values(spark):
    responses_df = create_df(spark, "x int", [None, 99, 0, -1, 5])
    report_df = statistics.summarize_missing_values(responses_df, ["x"], unknown=[99])
    assert rows(report_df) == [("x", 5, 1, 1, 1, 1, 0.4)]


def test_cap_to_total_applies_only_when_both_values_are_non_null(spark):
    data = [(1, 9, 5), (2, 9, None), (3, None, 5)]
    df = create_df(spark, "row_id long, part int, whole int", data)
    assert collect_column(variables.cap_to_total(df, ["part"], "whole"), "part") == [
        5,
        9,
        None,
    ]


def test_one_hot_encodes_null_as_zero(spark):
    encoded_df = variables.one_hot(
        create_df_with_row_ids(spark, [1, 2, None]), "x", {"two": 2}
    )
    assert collect_column(encoded_df, "two") == [0, 1, 0]


def test_shifted_log_shifts_even_when_minimum_is_positive(spark):
    def compute_logs(values):
        return collect_column(
            variables.shifted_log(create_df_with_row_ids(spark, values), {"log": "x"}),
            "log",
        )

    assert compute_logs([2, 4]) == pytest.approx([math.log(4), math.log(6)])
    assert compute_logs([-1, 0, 3, None]) == pytest.approx([None, 0, math.log(4), None])


def test_nulls_are_imputed_with_group_mean(spark):
    df = create_df(spark, "g int, x double", [(1, 1), (1, 5), (1, None), (2, None)])
    imputed_df = variables.fill_with_mean(df, ["x"], ["g"])
    assert rows(imputed_df) == [(1, 1), (1, 3), (1, 5), (2, None)]


def test_quantile_bins_assigns_ties_to_same_bin(either):
    binned_df = variables.quantile_bins(
        create_df_with_row_ids(either, [1, 2, 2, 2, 3, 4, None]), {"bin": "x"}, 2
    )
    assert collect_column(binned_df, "bin") == [0, 0, 0, 0, 1, 1, None]
