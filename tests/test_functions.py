"""Tests for column expressions, covering cases where they differ from Spark's built-ins."""

import math

import pytest

from hearthstat.functions import aggregates, arithmetic, distributions, text
from hearthstat.functions.expressions import explode_cases, literal, is_in, to_column
from tests import brute_force
from tests.support import approx_row, create_df, rows


def evaluate_expression(spark, ddl, values, expression):
    return [
        row[0] for row in create_df(spark, ddl, values).select(expression).collect()
    ]


def test_literal_escapes_quotes_and_backslashes(spark):
    values = ("it's a \\ 'test'", 0.1, 1e-9, 3, True, None)
    assert tuple(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_negated_is_in_keeps_nulls(spark):
    codes = create_df(spark, "code int", [11, 42, None])
    assert rows(codes.filter(f"NOT {is_in('code', [11, 12])}")) == [(None,), (42,)]
    assert codes.filter(is_in("code", [])).isEmpty()


def test_explode_cases_emits_one_row_per_case(spark):
    wide_df = create_df(spark, "a int, b int", [(1, None)])
    long_df = wide_df.select(explode_cases(["name", "x"], {"a": "a", "b": "b"}))
    assert rows(long_df) == [("a", 1), ("b", None)]


def test_row_statistics_ignore_nulls(spark):
    ddl = "a double, b double, c double"
    values = [(1, 9, 2), (1, None, 4), (None, None, None), (2, -2, None)]
    assert evaluate_expression(spark, ddl, values, arithmetic.row_sum(*"abc")) == [
        12,
        5,
        0,
        0,
    ]
    nonzero_sum = arithmetic.row_sum(*"abc", zero_as_null=True)
    assert evaluate_expression(spark, ddl, values, nonzero_sum) == [12, 5, None, None]
    assert evaluate_expression(spark, ddl, values, arithmetic.row_mean(*"abc")) == [
        4,
        2.5,
        None,
        0,
    ]
    assert evaluate_expression(spark, ddl, values, arithmetic.row_median(*"abc")) == [
        2,
        2.5,
        None,
        0,
    ]


def test_array_sum_treats_null_as_zero(spark):
    values = [[1, None, 2], [], None]
    assert evaluate_expression(
        spark, "x array<double>", values, arithmetic.array_sum("x")
    ) == [3, 0, 0]


def test_division_by_zero_and_non_finite_values_return_null(spark):
    inverse = arithmetic.ratio("1", "x")
    assert evaluate_expression(spark, "x double", [2, 0, None], inverse) == [
        0.5,
        None,
        None,
    ]
    values = [1, math.inf, -math.inf, math.nan]
    assert evaluate_expression(
        spark, "x double", values, to_column(arithmetic.finite("x"))
    ) == [1, None, None, None]


def test_recode_does_not_chain_mappings(spark):
    recoded = arithmetic.recode("x", {1: 2, 2: 1, 9: None})
    assert evaluate_expression(spark, "x int", [1, 2, 3, 9, None], recoded) == [
        2,
        1,
        3,
        None,
        None,
    ]


def test_null_outside_uses_inclusive_bounds_with_tolerance(spark):
    values = [49.9, 50 - 1e-12, 100, 100.1, None]
    actual = evaluate_expression(
        spark, "x double", values, arithmetic.null_outside("x", 50, 100)
    )
    assert actual == [None, 50 - 1e-12, 100, None, None]


def test_total_defaults_to_zero_and_applies_filter(spark):
    assert evaluate_expression(
        spark, "x double", [None, None], aggregates.total("x")
    ) == [0]
    assert evaluate_expression(
        spark, "x double", [1, 5], aggregates.total("x", where="x > 2")
    ) == [5]


def test_correlation_uses_complete_pairs_and_is_null_for_constant_column(spark):
    ddl = "x double, y double"
    correlation = aggregates.correlation("x", "y")
    pairs = [(1, 3), (2, 2), (3, 1), (99, None)]
    assert evaluate_expression(spark, ddl, pairs, correlation) == [pytest.approx(-1)]
    assert evaluate_expression(
        spark, ddl, [(0.1, 1), (0.1, 2), (0.1, 4), (7, None)], correlation
    ) == [None]


def test_title_case_capitalizes_after_any_non_letter(spark):
    expected = {
        "g.NUTS s.potatoes620x": "G.Nuts S.Potatoes620X",
        " sweet  POTATOES ": " Sweet  Potatoes ",
        "éPINARD-maÏs\tdoux": "Épinard-Maïs\tDoux",
        "": "",
        None: None,
    }
    assert evaluate_expression(
        spark, "x string", expected, text.title_case("x")
    ) == list(expected.values())


def test_keys_are_parsed_from_strings(spark):
    expected = {"12": 12, " 012.0 ": 12, "9" * 18: 10**18 - 1}
    expected |= dict.fromkeys(
        ["9" * 19, "12.5", "12.00", "-3", "1e3", "12\n", "n/a", "", None]
    )
    assert evaluate_expression(
        spark, "x string", expected, text.normalize_key("x")
    ) == list(expected.values())
    sliced = text.slice_key("x", [(0, 6), (10, 12)])
    assert evaluate_expression(spark, "x string", ["H00101-04-01", "H0"], sliced) == [
        "H0010101",
        "H0",
    ]


def test_format_stat_rounds_half_to_even(spark):
    percent = text.format_stat("x", 0, "{}%")
    gini = text.format_stat("x", 2, "({})")
    assert evaluate_expression(spark, "x double", [46.5, 47.5, None], percent) == [
        "46%",
        "48%",
        None,
    ]
    assert evaluate_expression(spark, "x double", [0.4, 0.125, -1e-17], gini) == [
        "(0.40)",
        "(0.12)",
        "(0.00)",
    ]


def test_t_critical_values(spark):
    dofs = [1, 2, 3, 7, 30, 120, 121, 500, 5000]
    actual = evaluate_expression(
        spark, "df long", [*dofs, 0, -2], distributions.t_critical("df")
    )
    assert actual == approx_row([*map(brute_force.t_critical, dofs), None, None], 1e-10)
    assert actual[:2] == pytest.approx([12.706204736, 4.302652730])
