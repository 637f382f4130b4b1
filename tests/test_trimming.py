"""Tests for percentile trimming."""

import numpy as np
import pandas as pd

from hearthstat.operators.trimming import (
    QuantileCutoff,
    flag_outliers,
    trim_entities,
    trim_rows,
    trim_values,
)
from tests.support import assert_tables_equal, collect_column, create_df, rows

ONE_TO_FIVE = [(i, i) for i in range(1, 6)] + [(6, None)]


def test_trim_values_computes_lower_bound_after_upper_trim(either):
    df = create_df(either, "row_id long, x double", ONE_TO_FIVE)
    trimmed_df = trim_values(df, hit=[QuantileCutoff("x", 0.3, 0.75)])
    assert collect_column(trimmed_df, "x") == [None, 2, 3, 4, None, None]
    assert collect_column(trimmed_df, "hit") == [True, False, False, False, True, False]


def test_trim_rows_computes_all_bounds_before_trimming(either):
    df = create_df(either, "row_id long, x double", ONE_TO_FIVE)
    assert collect_column(trim_rows(df, [QuantileCutoff("x", 0.3, 0.75)]), "x") == [
        3,
        4,
        None,
    ]


def test_sequential_trimming_matches_pandas_reference(either):
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame(rng.lognormal(size=(300, 3)).round(1), columns=list("abc"))
    pdf = pdf.mask(rng.random(pdf.shape) < 0.1).assign(g=rng.integers(0, 2, 300))
    cutoffs = [QuantileCutoff(column, high=0.9) for column in "abc"]
    trimmed_df = trim_values(
        either.createDataFrame(pdf).replace(np.nan, None), ["g"], hit=cutoffs
    )
    for column in "abc":
        upper_bound = pdf.groupby("g")[column].transform("quantile", 0.9)
        pdf.loc[pdf[column] > upper_bound + 1e-12, list("abc")] = np.nan
    assert_tables_equal(trimmed_df.drop("hit"), pdf)


def test_cutoff_respects_predicate_and_tolerates_floating_point_error(spark):
    data = zip(range(5), ["cut"] * 4 + ["free"], [0.3, 0.3, 0.1 + 0.2, 9, 99])
    df = create_df(spark, "row_id long, kind string, x double", data)
    flagged_df = flag_outliers(
        df, outlier=[QuantileCutoff("x", high=0.25, where="kind = 'cut'")]
    )
    assert collect_column(flagged_df, "outlier") == [False, False, False, True, False]
    assert not any(collect_column(flag_outliers(df, outlier=[]), "outlier"))


def test_drops_all_rows_of_outlier_entity(spark):
    df = create_df(
        spark, "hh int, x double", [(1, 4), (1, 4), (1, 4), (2, 1), (2, 6), (3, 5)]
    )
    cutoffs = [QuantileCutoff("x", high=0.9)]
    assert set(rows(trim_rows(df, cutoffs, entity=["hh"]), "hh")) == {(1,), (3,)}
    assert set(rows(trim_entities(df, ["hh"], ["x"], cutoffs), "hh")) == {(2,), (3,)}
