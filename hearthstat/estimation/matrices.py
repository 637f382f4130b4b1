"""Distributed sparse matrices, one per `model`, in coordinate format (`row`, `col`, `value`).

Rows and columns have string labels and are hash-partitioned into tiles. Each task only loads
tiles, so a larger matrix needs more tasks and more steps, but no more memory per task.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from hearthstat.functions.expressions import with_columns, alias_columns
from hearthstat.operators.relational import union_by_name
from hearthstat.runtime import materialize, register_module_by_value

TILE = 400
ENTRY_COLUMNS = ["model", "row", "col", "value"]
_SCHEMA = "model long, row string, col string, value double"

register_module_by_value(__name__)


def transpose(matrix: DataFrame) -> DataFrame:
    """Swap the rows and columns of a matrix."""
    return with_columns(matrix, row="col", col="row")


def scale_matrix(matrix: DataFrame, factor: str) -> DataFrame:
    """Multiply every entry by the SQL expression `factor`."""
    return with_columns(matrix, value=f"({factor}) * value").select(ENTRY_COLUMNS)


def add_matrices(*matrices: DataFrame) -> DataFrame:
    """Add matrices element-wise. Duplicate entries within a matrix are also summed."""
    entries = union_by_name(matrix.select(ENTRY_COLUMNS) for matrix in matrices)
    return entries.groupBy(*ENTRY_COLUMNS[:3]).agg(*alias_columns(value="sum(value)"))


def multiply_matrices(
    left: DataFrame, right: DataFrame, shape: tuple[int, int, int]
) -> DataFrame:
    """Multiply `left` by `right`. `shape` is the approximate (rows, inner dimension, columns)."""

    def multiply_tiles(tiles: pd.DataFrame) -> pd.DataFrame:
        a, b = (
            _entries_to_dense(tiles[tiles["is_left"] == side]) for side in (True, False)
        )
        inner_labels = a.columns.intersection(b.index)
        values = a[inner_labels].to_numpy() @ b.loc[inner_labels].to_numpy()
        return _dense_to_entries(
            pd.DataFrame(values, a.index, b.columns), tiles["model"].iloc[0]
        )

    def explode_tile_indices(size: int) -> str:
        return f"explode(sequence(0, {_count_tiles(size) - 1}))"

    n_rows, n_inner, n_cols = shape
    sides = [
        with_columns(
            left,
            is_left="true",
            i=_tile_index_expr("row", n_rows),
            k=_tile_index_expr("col", n_inner),
            j=explode_tile_indices(n_cols),
        ),
        with_columns(
            right,
            is_left="false",
            k=_tile_index_expr("row", n_inner),
            j=_tile_index_expr("col", n_cols),
            i=explode_tile_indices(n_rows),
        ),
    ]
    tiles = union_by_name(
        side.select(*ENTRY_COLUMNS, "is_left", *"ijk") for side in sides
    ).groupBy("model", *"ijk")
    partial_products = tiles.applyInPandas(multiply_tiles, _SCHEMA)
    return (
        add_matrices(partial_products)
        if _count_tiles(n_inner) > 1
        else partial_products
    )


def generalized_inverse(
    matrix: DataFrame, size: int, tolerance: float
) -> tuple[DataFrame, DataFrame]:
    """Return a generalized inverse and the `rank` of each symmetric positive semi-definite matrix.

    `size` is the approximate dimension. Diagonal tiles are swept in sequence (block Gauss-Jordan
    elimination). Eigenvectors whose eigenvalue is at most `tolerance` are dropped as collinear.
    """

    def invert_tile(entries: pd.DataFrame) -> pd.DataFrame:
        tile = _entries_to_dense(entries)
        tile = tile.reindex(columns=tile.index, fill_value=0.0)
        eigvals, eigvecs = np.linalg.eigh(tile.to_numpy())
        is_nonzero = eigvals > tolerance
        tile[:] = (eigvecs[:, is_nonzero] / eigvals[is_nonzero]) @ eigvecs[
            :, is_nonzero
        ].T
        inverse = _dense_to_entries(tile, entries["model"].iloc[0])
        return inverse.assign(rank=np.where(inverse.index == 0, is_nonzero.sum(), 0))

    pivot_inverses = []
    for tile_index in range(_count_tiles(size)):
        in_pivot_row, in_pivot_col = (
            f"{_tile_index_expr(axis, size)} = {tile_index}" for axis in ("row", "col")
        )
        pivot_tiles = matrix.where(f"{in_pivot_row} AND {in_pivot_col}").groupBy(
            "model"
        )
        pivot_inverse = materialize(
            pivot_tiles.applyInPandas(invert_tile, f"{_SCHEMA}, rank long")
        )
        pivot_inverses.append(pivot_inverse)
        if _count_tiles(size) == 1:
            matrix = scale_matrix(pivot_inverse, "-1")
            break
        off_diagonal = matrix.where(f"{in_pivot_row} AND NOT {in_pivot_col}")
        swept_row = materialize(
            multiply_matrices(pivot_inverse, off_diagonal, (1, 1, size))
        )
        schur_update = scale_matrix(
            multiply_matrices(transpose(off_diagonal), swept_row, (size, 1, size)), "-1"
        )
        submatrix = matrix.where(f"NOT {in_pivot_row} AND NOT {in_pivot_col}")
        matrix = materialize(
            add_matrices(
                scale_matrix(pivot_inverse, "-1"),
                swept_row,
                transpose(swept_row),
                submatrix,
                schur_update,
            )
        )
    return scale_matrix(matrix, "-1"), union_by_name(pivot_inverses).groupBy(
        "model"
    ).agg(*alias_columns(rank="sum(rank)"))


def _count_tiles(size: int) -> int:
    return max(math.ceil(size / TILE), 1)


def _tile_index_expr(name: str, size: int) -> str:
    return f"pmod(hash({name}), {_count_tiles(size)})"


def _entries_to_dense(entries: pd.DataFrame) -> pd.DataFrame:
    (i, rows), (j, cols) = (
        pd.factorize(entries[axis], sort=True) for axis in ("row", "col")
    )
    values = np.zeros((len(rows), len(cols)))
    np.add.at(values, (i, j), entries["value"].to_numpy())
    return pd.DataFrame(values, rows, cols)


def _dense_to_entries(tile: pd.DataFrame, model: int) -> pd.DataFrame:
    values = tile.to_numpy()
    i, j = np.nonzero(values)
    columns = [np.full(len(i), model), tile.index[i], tile.columns[j], values[i, j]]
    return pd.DataFrame(dict(zip(ENTRY_COLUMNS, columns, strict=True)))
