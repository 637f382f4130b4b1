"""Tests for first differences, rank-weighted sums, cumulative sums and forward fill."""

import numpy as np
import pandas as pd
import pytest

from hearthstat.operators.ordered import (
    first_difference,
    forward_fill,
    rank_weighted_sums,
    exclusive_cumulative_sum,
)
from tests.support import approx_row, collect_column, create_df, rows, session_with


def test_first_difference_skips_missing_waves_and_propagates_nulls(spark):
    values = [(1, 2013, 7), (1, 2009, 1), (1, 2010, 3), (2, 2009, None), (2, 2010, 5)]
    panel = create_df(spark, "hh int, wave int, x int", values)
    diffs = first_difference(panel, ["hh"], "wave", ["x"])
    assert [row[2] for row in rows(diffs, "hh", "wave", "d_x")] == [
        None,
        2,
        4,
        None,
        None,
    ]


@pytest.mark.parametrize("groups_fit", [True, False])
def test_exclusive_cumulative_sum_spans_range_partitions(spark, groups_fit):
    values = [("hot" if i % 5 else f"cold{i % 3}", i, i % 7) for i in range(400)]
    df = create_df(spark, "k string, i int, x long", values)
    expected = pd.DataFrame(values, columns=df.columns)
    actual = collect_column(
        exclusive_cumulative_sum(df, ["k"], "i", "x", "before", groups_fit),
        "before",
        "i",
    )
    assert actual == list(expected.groupby("k")["x"].cumsum() - expected["x"])


@pytest.mark.parametrize("ranges", [1, 23])
def test_rank_weighted_sums_are_independent_of_partitioning(spark, ranges):
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": ranges,
    }
    rng = np.random.default_rng(5)
    groups = {
        "heaped": np.append(np.full(600, 2.0), rng.normal(size=300)),
        "pair": np.array([7.0, -1.0]),
        "single": np.array([3.0]),
    }
    values = [(name, x) for name, xs in groups.items() for x in rng.permutation(xs)]
    df = create_df(
        session_with(spark, settings), "k string, x double", values
    ).repartition(5)
    expected = [
        (
            name,
            len(xs),
            xs.sum(),
            xs.min(),
            xs.max(),
            np.abs(xs[:, None] - xs).sum() / 2,
        )
        for name, xs in groups.items()
    ]
    actual = rows(rank_weighted_sums(df, ["k"], ["x"], ["x"]))
    assert actual == [approx_row(row, 1e-12) for row in expected]


def test_forward_fill_uses_results_of_previous_pass(either):
    values = [
        (1, "a", 1, None),
        (2, "a", 1, 10),
        (3, "a", 2, 20),
        (4, "a", 1, None),
        (5, "a", 3, None),
        (6, "a", None, 30),
        (7, None, 1, 40),
        (8, None, 1, None),
    ]
    df = create_df(either, "row_id long, county string, use int, price double", values)
    filled = forward_fill(df, "price", [["county", "use"], ["county"]])
    assert collect_column(filled, "price") == [None, 10, 20, 10, 10, 30, 40, None]
    assert collect_column(filled, "filled_by") == [None, 0, 0, 1, 2, 0, 0, None]


def test_forward_fill_spans_all_null_partitions(cramped):
    non_null_values = {3: 1.0, 250: 2.0}
    values = [(i, 1, non_null_values.get(i)) for i in range(300)]
    df = create_df(cramped, "row_id long, k int, x double", values)
    assert (
        collect_column(forward_fill(df, "x", [["k"]]), "x")
        == [None] * 3 + [1] * 247 + [2] * 50
    )
