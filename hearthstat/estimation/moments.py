"""Solve normal equations inside a Spark expression, one small system per row.

Matrices are flat arrays in row-major order. They hold the centred cross-products of the regressors
followed by the outcome, so their size depends on the model and never on the data.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from hearthstat.functions.expressions import array_of, with_columns, literal

# A regressor is collinear if earlier ones leave less than this share of its variance unexplained.
COLLINEARITY_TOLERANCE = 1e-10
# A variable is constant if centring leaves less than this share of its raw sum of squares.
ZERO_VARIANCE_TOLERANCE = 1e-22


def centred_product(a: str, b: str) -> str:
    """Build a numerically stable, single-pass aggregate for the sum of centred cross-products."""
    return f"covar_pop({a}, {b}) * count(*)"


def symmetric_matrix(size: int, entry_fn: Callable[[int, int], str]) -> str:
    """Build a symmetric matrix. Mirrored entries share an expression, so Spark computes it once."""
    return array_of(
        entry_fn(min(i, j), max(i, j)) for i in range(size) for j in range(size)
    )


def solve(moments: DataFrame, n_regressors: int) -> DataFrame:
    """Add `slopes`, `inverse`, `ssr`, `tss` and `identified` to rows of aggregated moments.

    `moments` has the matrix `products` and the array `raw_squares` of uncentred sums of squares.
    Uses the sweep operator (Goodnight 1979): sweeping the regressors yields their negated inverse
    cross-product matrix, the slopes and the residual sum of squares in place. A near-zero pivot
    makes the matrix null, so an unidentified group returns nulls instead of failing the job.
    """
    size = n_regressors + 1
    outcome_index = n_regressors
    row = f"int(i / {size})"
    column = f"i % {size}"
    pivot = f"m[p * {size + 1}]"
    pivot_threshold = (
        f"greatest({literal(COLLINEARITY_TOLERANCE)} * products[p * {size + 1}], "
        f"{literal(ZERO_VARIANCE_TOLERANCE)} * raw_squares[p])"
    )
    sweep_expr = f"""
        aggregate(sequence(0, {n_regressors - 1}), products, (m, p) ->
            if({pivot} > {pivot_threshold}, transform(m, (entry, i) -> CASE
                WHEN {row} = p AND {column} = p THEN -1 / {pivot}
                WHEN {row} = p OR {column} = p THEN entry / {pivot}
                ELSE entry - m[{row} * {size} + p] * m[p * {size} + {column}] / {pivot}
            END), NULL))"""
    regressor_indices = range(n_regressors)
    last_index = size * size - 1
    has_variance = f"products[{last_index}] > {literal(ZERO_VARIANCE_TOLERANCE)} * raw_squares[{outcome_index}]"
    return with_columns(
        with_columns(moments, _swept=sweep_expr),
        identified="_swept IS NOT NULL",
        slopes=array_of(
            f"_swept[{i * size + outcome_index}]" for i in regressor_indices
        ),
        inverse=f"transform(filter(_swept, (entry, i) -> {row} < {outcome_index} "
        f"AND {column} < {outcome_index}), entry -> -entry)",
        ssr=f"if(_swept[{last_index}] < 0, 0, _swept[{last_index}])",
        tss=f"if({has_variance}, products[{last_index}], 0)",
    ).drop("_swept", "products", "raw_squares")
