"""Exact least squares on sparse terms, with one factor absorbed.

The factor is absorbed by demeaning within its levels (Frisch-Waugh), so each level adds only one
matrix row. The cross-product matrix of the remaining terms also stays distributed and is inverted
blockwise. The same direct, non-iterative solver is used for any number of levels.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from hearthstat.estimation.least_squares import INTERCEPT
from hearthstat.estimation.matrices import (
    generalized_inverse,
    multiply_matrices,
    scale_matrix,
    add_matrices,
    transpose,
)
from hearthstat.functions.expressions import with_columns, literal, alias_columns
from hearthstat.operators.relational import join_prepared_stats
from hearthstat.runtime import prepare_lookup, materialize

OUTCOME = "outcome"
# A direction is treated as collinear if its variation is below this tolerance times the row count.
_COLLINEARITY_TOLERANCE = 1e-12


class ModelDimensions(NamedTuple):
    """Approximate counts of rows, absorbed levels and remaining terms in the largest model."""

    rows: int
    levels: int
    terms: int


class AbsorbedFit(NamedTuple):
    """Fit results keyed by `model`. `row` is an absorbed level or a term, and `col` is a term."""

    means: DataFrame  # mean `value` per level and term, with `level_rows`
    inverse: DataFrame  # inverse of the demeaned cross-product matrix
    slopes: DataFrame  # `slope` per term; -1 for the outcome
    effects: DataFrame  # `effect` and `level_rows` per level
    quality: DataFrame  # `rank` of the terms and residual sum of squares `ssr`


def sum_terms_by_level(cells: DataFrame) -> DataFrame:
    """Return the weighted sum of each term per absorbed level, as a matrix."""
    terms = cells.selectExpr(
        "model", "absorbed AS row", "weight", "inline(vector) AS (col, value)"
    )
    return add_matrices(scale_matrix(terms, "weight"))


def outer_products(cells: DataFrame) -> DataFrame:
    """Return each vector's weighted outer product, unsummed. Vectors have one entry per feature."""
    exploded = cells.selectExpr(
        "model", "weight", "vector", "inline(vector) AS (row, other)"
    )
    return scale_matrix(
        exploded.selectExpr("*", "inline(vector) AS (col, value)"), "weight * other"
    )


def fit_absorbed(
    cells: DataFrame, dims: ModelDimensions, ridge: float = 0.0
) -> AbsorbedFit:
    """Fit each `model` on cells with a `weight`, an `outcome`, an `absorbed` level and a `vector`.

    A vector is an array of (term, value). The ridge penalty shrinks all effects and all slopes
    except the intercept, as if each had `ridge` additional observations equal to 0.
    """
    cells = with_columns(
        cells, vector=f"array_append(vector, struct('{OUTCOME}' term, outcome value))"
    )
    level_counts = cells.groupBy("model", *alias_columns(row="absorbed")).agg(
        *alias_columns(level_rows="sum(weight)")
    )
    penalized_count = f"(level_rows + {literal(ridge)})"
    sums = sum_terms_by_level(cells).join(level_counts, ["model", "row"])
    means = materialize(with_columns(sums, value=f"value / {penalized_count}"))
    shape = (dims.terms, dims.levels, dims.terms)
    mean_correction = multiply_matrices(
        transpose(means), scale_matrix(means, f"-{penalized_count}"), shape
    )
    penalty = f"if(row = col AND col NOT IN ('{OUTCOME}', '{INTERCEPT}'), {literal(ridge)}, 0)"
    within_products = materialize(
        with_columns(
            add_matrices(outer_products(cells), mean_correction),
            value=f"value + {penalty}",
        )
    )

    gram_matrix = within_products.filter(f"'{OUTCOME}' NOT IN (row, col)")
    inverse, ranks = generalized_inverse(
        gram_matrix, dims.terms, _COLLINEARITY_TOLERANCE * dims.rows
    )
    moments = within_products.filter(f"row = '{OUTCOME}'").selectExpr(
        "model", "col", "value AS moment"
    )
    grouped = inverse.join(moments, ["model", "col"]).groupBy(
        "model", *alias_columns(col="row")
    )
    slopes = moments.join(
        grouped.agg(*alias_columns(slope="sum(value * moment)")),
        ["model", "col"],
        "left",
    )
    slopes = prepare_lookup(
        with_columns(slopes, slope=f"if(col = '{OUTCOME}', -1, coalesce(slope, 0))")
    )

    by_level = join_prepared_stats(means, slopes, ["model", "col"]).groupBy(
        "model", "row", "level_rows"
    )
    ssr = slopes.groupBy("model").agg(
        *alias_columns(ssr="greatest(-sum(slope * moment), 0)")
    )
    fit_stats = with_columns(
        ranks.join(ssr, "model", "right"), rank="coalesce(rank, 0)"
    )
    effects = by_level.agg(*alias_columns(effect="-sum(value * slope)"))
    return AbsorbedFit(means, inverse, slopes, effects, fit_stats)
