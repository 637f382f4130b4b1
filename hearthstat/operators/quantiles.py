"""Exact interpolated quantiles for groups of any size.

Spark's `percentile` buffers a group's distinct values in one task. That works for a price cell but
does not scale to a national column, so group sizes are checked first. For each oversized group, a
few histogram passes narrow every requested quantile to a bracket containing few rows. Values
outside the bracket are then clamped to its bounds, which preserves the ranks inside it and limits
the number of distinct values passed to `percentile`. Only counts and bracket contents are shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthstat.functions.expressions import (
    Expression,
    all_not_null,
    array_of,
    case_when,
    with_columns,
    explode_cases,
    literal,
    alias_columns,
)
from hearthstat.operators.relational import join_group_stats, union_by_name
from hearthstat.operators.skew import join_lookup
from hearthstat.runtime import inline_if_tiny, max_group_rows

HISTOGRAM_BINS = 8192


class Quantile(NamedTuple):
    """The quantile `p` of a column or expression, at position p * (n - 1) of its sorted values."""

    value: str
    p: float


def median(value: str) -> Quantile:
    """Return a `Quantile` specifying the interpolated median of `value`."""
    return Quantile(value, 0.5)


def summarize(
    df: DataFrame,
    by: Sequence[str],
    aggregations: Mapping[str, Quantile | Expression],
    groups_fit: bool = False,
    copies: str = "1",
) -> DataFrame:
    """Compute exact quantiles and standard aggregates per group, named as in `aggregations`.

    Values must be finite. Null values and rows with a null key are skipped. `copies` is the
    frequency weight of a pre-aggregated row and applies only to quantiles. Set `groups_fit` to skip
    the size check when `groups_fit_in_task` is known to be true. Otherwise `df` is read more than
    once, so materialize it if it is expensive to compute.
    """
    valid_df = df.filter(all_not_null(by))
    quantiles = {
        name: agg for name, agg in aggregations.items() if isinstance(agg, Quantile)
    }
    probabilities: dict[str, list[float]] = {}
    for value, p in sorted(set(quantiles.values())):
        probabilities.setdefault(value, []).append(float(p))

    inputs = {value: value for value in probabilities}
    brackets = (
        _compute_brackets(valid_df, by, probabilities, copies)
        if quantiles and not groups_fit
        else None
    )
    if brackets is not None:
        valid_df = join_group_stats(valid_df, brackets, by)
        inputs = {
            v: _clamp_to_brackets(v, i, len(ps))
            for i, (v, ps) in enumerate(probabilities.items())
        }

    def build_percentile_expr(value: str, p: float) -> str:
        # All quantiles of a value share one aggregate expression, so Spark evaluates it only once.
        probability_array = array_of(map(literal, probabilities[value]))
        aggregate = (
            f"percentile({inputs[value]}, {probability_array}, bigint({copies}))"
        )
        return f"{aggregate}[{probabilities[value].index(p)}]"

    agg_exprs = {
        **aggregations,
        **{
            name: build_percentile_expr(*quantile)
            for name, quantile in quantiles.items()
        },
    }
    return valid_df.groupBy(*by).agg(*alias_columns(**agg_exprs))


def _clamp_to_brackets(value: str, column_index: int, num_quantiles: int) -> str:
    """Return SQL that clamps a value outside all of its brackets to a bracket bound.

    Values in groups without brackets are unchanged.
    """
    value, cases = f"({value})", []
    for quantile_index in range(num_quantiles):
        low = f"_low{column_index}_{quantile_index}"
        high = f"_high{column_index}_{quantile_index}"
        cases += [
            f"WHEN {value} < {low} THEN {low}",
            f"WHEN {value} <= {high} THEN {value}",
        ]
    return f"CASE {' '.join(cases)} WHEN {value} > {high} THEN {high} ELSE {value} END"


def _compute_brackets(
    df: DataFrame,
    by: Sequence[str],
    probabilities: Mapping[str, Sequence[float]],
    copies: str,
) -> DataFrame | None:
    """Compute the bounds `_low<i>_<j>` and `_high<i>_<j>` around quantile j of value i.

    Returns one row per oversized group, or None if there are none.
    """
    keys = [*by, "_column"]
    columns = {i: f"double({value})" for i, value in enumerate(probabilities)}
    values = df.select(
        *by,
        *alias_columns(_copies=copies),
        explode_cases(["_column", "_value"], columns),
    )
    values = values.filter("_value IS NOT NULL")
    is_oversized = f"_rows > {max_group_rows(df.sparkSession)} AND _low < _high"

    passes = [
        inline_if_tiny(_initial_brackets(df, by, probabilities, copies, is_oversized))
    ]
    while not (oversized_brackets := passes[-1].filter(is_oversized)).isEmpty():
        passes.append(
            inline_if_tiny(_narrow_brackets(values, oversized_brackets, keys))
        )
    if len(passes) == 1:
        return None

    bound_exprs = {
        f"{bound}{i}_{j}": f"max({bound}) FILTER (WHERE _column = {i} AND _target = {j})"
        for i, ps in enumerate(probabilities.values())
        for j in range(len(ps))
        for bound in ("_low", "_high")
    }
    # Only oversized groups have brackets, so coalesce these few rows to avoid a shuffle.
    final_brackets = union_by_name(passes).filter(f"NOT ({is_oversized})").coalesce(1)
    return inline_if_tiny(
        final_brackets.groupBy(*by).agg(*alias_columns(**bound_exprs))
    )


def _initial_brackets(
    df: DataFrame,
    by: Sequence[str],
    probabilities: Mapping[str, Sequence[float]],
    copies: str,
    is_oversized: str,
) -> DataFrame:
    """Return the initial bracket and sorted `_position` for each quantile of an oversized group.

    The same aggregation also serves as the group size check.
    """
    extents = {
        f"_extent{i}": f"struct(sum(if(({value}) IS NULL, 0, {copies})) AS _n, "
        f"count({value}) AS _rows, double(min({value})) AS _low, double(max({value})) AS _high)"
        for i, value in enumerate(probabilities)
    }
    explode_expr = f"posexplode({array_of(extents)}) AS (_column, _extent)"
    ranges = (
        df.groupBy(*by).agg(*alias_columns(**extents)).selectExpr(*by, explode_expr)
    )
    probability_arrays = {
        i: array_of(map(literal, ps)) for i, ps in enumerate(probabilities.values())
    }
    targets = (
        ranges.select(*by, "_column", "_extent.*")
        .filter(is_oversized)
        .selectExpr(
            "*",
            f"posexplode({case_when('_column', probability_arrays)}) AS (_target, _p)",
        )
    )
    is_finite = "greatest(abs(_low), abs(_high)) < double('inf')"
    position = (
        f"if({is_finite}, _p * (_n - 1), raise_error('quantiles need finite values'))"
    )
    return with_columns(targets, _position=position).drop("_n", "_p")


def _narrow_brackets(
    values: DataFrame, brackets: DataFrame, keys: list[str]
) -> DataFrame:
    """Narrow each bracket to the histogram bin containing the two ranks adjacent to its quantile."""
    bracket_keys = [*keys, "_low", "_high"]
    distinct_brackets = inline_if_tiny(
        brackets.select(bracket_keys).coalesce(1).distinct()
    )
    # Bin 0 contains all values below the bracket, so cumulative counts are ranks in the whole group.
    binned = with_columns(
        join_lookup(values, distinct_brackets, keys, "inner").filter("_value <= _high"),
        _bin=f"width_bucket(_value, _low, _high, {HISTOGRAM_BINS})",
    )
    bins = binned.groupBy(*bracket_keys, "_bin").agg(
        *alias_columns(
            _ranks="sum(_copies)",
            _count="count(*)",
            _min="min(_value)",
            _max="max(_value)",
        )
    )
    ranked = with_columns(
        bins,
        _upto=F.sum("_ranks").over(Window.partitionBy(*bracket_keys).orderBy("_bin")),
    )
    contains_target_rank = (
        "_upto > floor(_position) AND _upto - _ranks <= ceil(_position)"
    )
    target_bins = ranked.join(brackets, bracket_keys).filter(contains_target_rank)
    # If the ranks fall in different bins, use the lower bin's maximum and the upper bin's minimum.
    narrowed = target_bins.groupBy(*bracket_keys, "_target", "_position").agg(
        *alias_columns(
            _from="if(count(*) = 1, min(_min), min(_max))",
            _to="if(count(*) = 1, max(_max), max(_min))",
            _rows="if(count(*) = 1, sum(_count), 0)",
        )
    )
    return with_columns(narrowed, _low="_from", _high="_to").drop("_from", "_to")
