"""Single-regressor model with two-way fixed effects: entity and cell (e.g. district and wave).

Entity effects are removed by demeaning. The remaining system for the cell effects is a graph
Laplacian in which cells are connected by routes (the cells an entity is observed in). It is applied
per route, never expanded into cell pairs, so an entity may have any number of periods. The system
is solved by preconditioned conjugate gradients: in a single task if it is small enough, otherwise
with distributed joins. The input rows are not rescanned between iterations.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from hearthstat.estimation.moments import ZERO_VARIANCE_TOLERANCE, centred_product
from hearthstat.functions.expressions import (
    all_not_null,
    case_when,
    with_columns,
    explode_cases,
    literal,
    alias_columns,
)
from hearthstat.operators.relational import join_group_stats
from hearthstat.operators.skew import join_lookup
from hearthstat.runtime import (
    materialize,
    materialize_in_buckets,
    max_group_rows,
    release,
    register_module_by_value,
)

# Stop iterating once the squared residual falls to this share of the variable's sum of squares.
_CONVERGENCE_TOLERANCE = 1e-26
# The regressor is collinear with the effects if they leave less than this share of its variance.
_RESIDUAL_VARIANCE_TOLERANCE = 1e-13
_NODE_KEYS = ["system", "cell"]
_ROUTE_KEYS = ["system", "route"]

register_module_by_value(__name__)


class ConvergenceError(RuntimeError):
    """Raised when the cell effects do not converge within the iteration limit."""


def two_way_effects(
    df: DataFrame,
    y: str,
    x: str,
    entity: str,
    cell: str,
    by: Sequence[str] = (),
    max_iterations: int | None = None,
) -> DataFrame:
    """Fit a two-way fixed effects regression for each group.

    Returns `n`, `entities`, `cells`, the slope `coef`, its entity-clustered `se` and `ssr`.
    `iterations` is the solver's iteration count. In exact arithmetic it is at most the number of
    cells; the default limit is at least ten times that. Exceeding `max_iterations` raises
    `ConvergenceError`, so `converged` is true for every returned estimate.
    """
    selected_df = df.select(*by, *alias_columns(entity=entity, cell=cell, x=x, y=y))
    valid_df = materialize(selected_df.where(all_not_null(selected_df.columns)))
    solution = materialize(
        _solve_cell_effects(
            materialize(_build_edges(valid_df, by)), [*by, "variable"], max_iterations
        )
    )
    if not solution.where("NOT converged").isEmpty():
        raise ConvergenceError("the cell effects did not converge")
    effects = solution.groupBy(*by, "cell").agg(
        *alias_columns(
            **{
                f"{v}_effect": f"max(effect) FILTER (WHERE variable = '{v}')"
                for v in "xy"
            },
            iterations="max(iterations)",
            converged="bool_and(converged)",
        )
    )
    adjusted_df = with_columns(
        join_group_stats(valid_df, effects, [*by, "cell"]),
        **{f"net_{v}": f"{v} - coalesce({v}_effect, 0)" for v in "xy"},
    )
    cell_counts = valid_df.groupBy(*by).agg(
        *alias_columns(cells="count(DISTINCT cell)")
    )
    return join_group_stats(_fit_clustered_slope(adjusted_df, by), cell_counts, by)


def _build_edges(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Build `route`-to-`cell` edges per variable, with their `visits` and `share` of the route.

    Entities with the same observation counts in the same cells share a route. An edge's `gap`, its
    summed deviation from the entity means, is its contribution to the right-hand side. Single-cell
    routes carry no information about the cell effects and are dropped.
    """
    route_hashes = ", ".join(
        f"sum(cast(xxhash64({seed}, cell) AS decimal(28, 0)))" for seed in (0, 1)
    )
    entity_stats = df.groupBy(*by, "entity").agg(
        *alias_columns(
            route=f"concat_ws('|', {route_hashes})",
            periods="count(*)",
            x_mean="avg(x)",
            y_mean="avg(y)",
        )
    )
    edge_aggs = {
        "visits": "count(*)",
        "share": "count(*) / count(DISTINCT entity) / max(periods)",
    }
    for v in "xy":
        edge_aggs |= {
            f"{v}_gap": f"sum({v} - {v}_mean)",
            f"{v}_squares": f"sum({v} * {v})",
        }
    edge_groups = join_group_stats(df, entity_stats, [*by, "entity"]).groupBy(
        *by, "route", "cell"
    )
    unpivot_expr = explode_cases(
        ["variable", "gap", "squares"], {v: (f"{v}_gap", f"{v}_squares") for v in "xy"}
    )
    edges = edge_groups.agg(*alias_columns(**edge_aggs)).where("share < 1")
    variable_edges = edges.select(*by, "route", "cell", "visits", "share", unpivot_expr)
    return with_columns(
        variable_edges, system=f"xxhash64({', '.join([*by, 'variable'])})"
    )


def _solve_cell_effects(
    edges: DataFrame, keys: list[str], max_iterations: int | None
) -> DataFrame:
    """Solve for each cell's `effect`.

    Only a few systems can be too large for one task, so their IDs are collected to the driver.
    """
    edge_counts = edges.groupBy("system").count()
    large_systems = dict(
        edge_counts.where(f"`count` > {max_group_rows(edges.sparkSession)}").collect()
    )
    is_large = edges["system"].isin(list(large_systems))
    solution = _solve_in_tasks(edges.where(~is_large), keys, max_iterations)
    if not large_systems:
        return solution
    iteration_limit = max_iterations or 10 * max(large_systems.values())
    return solution.unionByName(
        _solve_by_joins(edges.where(is_large), keys, iteration_limit)
    )


def _solve_in_tasks(
    edges: DataFrame, keys: list[str], max_iterations: int | None
) -> DataFrame:
    def solve_system(pdf):
        cell_idx, cells = pd.factorize(pdf["cell"], sort=True)
        route_idx = pd.factorize(pdf["route"])[0]
        visits = pdf["visits"].to_numpy()
        share = pdf["share"].to_numpy()
        degree = np.bincount(cell_idx, visits * (1 - share))
        residual = np.bincount(cell_idx, pdf["gap"])
        effect = np.zeros(len(cells))
        direction = residual / degree
        error = residual @ direction
        threshold = _CONVERGENCE_TOLERANCE * pdf["squares"].sum()
        iterations = 0
        while error > threshold and iterations < (max_iterations or 10 * len(cells)):
            demeaned = (
                direction[cell_idx]
                - np.bincount(route_idx, share * direction[cell_idx])[route_idx]
            )
            matvec = np.bincount(cell_idx, visits * demeaned)
            alpha = error / (direction @ matvec)
            effect = effect + alpha * direction
            residual = residual - alpha * matvec
            prev_error = error
            error = residual @ (residual / degree)
            direction = residual / degree + error / prev_error * direction
            iterations += 1
        key_values = {name: pdf[name].iloc[0] for name in keys}
        result = {
            "effect": effect,
            "iterations": iterations,
            "converged": error <= threshold,
        }
        return pd.DataFrame({**key_values, "cell": cells, **result})

    schema = StructType([*edges.select(*keys, "cell").schema])
    schema.add("effect", "double").add("iterations", "integer").add(
        "converged", "boolean"
    )
    return edges.groupBy(*keys).applyInPandas(solve_system, schema)


def _solve_by_joins(
    edges: DataFrame, keys: list[str], max_iterations: int
) -> DataFrame:
    """Run distributed conjugate gradients using the Chronopoulos and Gear (1989) variant.

    Both step sizes come from one aggregation, so each iteration materializes one table of cells.
    Edges are bucketed by route once and are not reshuffled as long as the cells can be broadcast.
    """
    edges = materialize_in_buckets(edges, _ROUTE_KEYS)

    def apply_laplacian(cells: DataFrame) -> DataFrame:
        edge_residuals = join_lookup(
            edges,
            cells.selectExpr(*_NODE_KEYS, "residual / degree AS push"),
            _NODE_KEYS,
        )
        route_means = edge_residuals.groupBy(*_ROUTE_KEYS).agg(
            *alias_columns(mean="sum(share * push)")
        )
        cell_groups = edges.join(route_means.hint("merge"), _ROUTE_KEYS).groupBy(
            *_NODE_KEYS
        )
        joined_df = cells.join(
            cell_groups.agg(*alias_columns(pull="sum(visits * mean)")), _NODE_KEYS
        )
        return materialize(
            with_columns(joined_df, response="seen * residual / degree - pull").drop(
                "pull"
            )
        )

    cell_aggs = alias_columns(
        seen="sum(visits)",
        degree="sum(visits * (1 - share))",
        residual="sum(gap)",
        squares="sum(squares)",
    )
    initial_state = with_columns(
        edges.groupBy(*keys, *_NODE_KEYS).agg(*cell_aggs),
        effect="0D",
        direction="0D",
        change="0D",
    )
    state = apply_laplacian(materialize(initial_state))
    prev_scalars = {}
    iteration_counts = {}
    convergence_aggs = alias_columns(
        error="sum(residual * residual / degree)",
        curvature="sum(response * residual / degree)",
        goal=f"{literal(_CONVERGENCE_TOLERANCE)} * sum(squares)",
    )
    for iteration in range(max_iterations + 1):
        unconverged = (
            state.groupBy("system")
            .agg(*convergence_aggs)
            .where("error > goal")
            .collect()
        )
        if not unconverged or iteration == max_iterations:
            break
        betas, alphas = {}, {}
        for system, error, curvature, _ in unconverged:
            prev_error, prev_alpha = prev_scalars.get(system, (float("inf"), 1.0))
            beta = error / prev_error
            alpha = error / (curvature - beta * error / prev_alpha)
            prev_scalars[system], iteration_counts[system] = (error, alpha), str(
                iteration + 1
            )
            betas[system], alphas[system] = literal(beta), literal(alpha)
        beta = case_when("system", betas, "0D")
        alpha = case_when("system", alphas, "0D")
        direction_df = with_columns(
            state,
            direction=f"residual / degree + {beta} * direction",
            change=f"response + {beta} * change",
        )
        next_state = with_columns(
            direction_df,
            effect=f"effect + {alpha} * direction",
            residual=f"residual - {alpha} * change",
        )
        state, prev_state = apply_laplacian(next_state), state
        release(prev_state)
    status_cols = alias_columns(
        iterations=case_when("system", iteration_counts, "0"),
        converged=literal(not unconverged),
    )
    return state.select(*keys, "cell", "effect", *status_cols)


def _fit_clustered_slope(adjusted_df: DataFrame, by: Sequence[str]) -> DataFrame:
    entity_stats = adjusted_df.groupBy(*by, "entity").agg(
        *alias_columns(
            n="count(*)",
            **{
                a + b: centred_product(f"net_{a}", f"net_{b}")
                for a, b in ("xx", "xy", "yy")
            },
            noise=f"{literal(_RESIDUAL_VARIANCE_TOLERANCE)} * var_pop(x) * count(*) "
            f"+ {literal(ZERO_VARIANCE_TOLERANCE)} * sum(x * x)",
            iterations="max(iterations)",
            converged="bool_and(converged)",
        )
    )
    entity_stats = materialize(entity_stats)
    slope_expr = "if(sum(xx) > sum(noise), try_divide(sum(xy), sum(xx)), NULL)"
    fitted_df = join_group_stats(
        entity_stats, entity_stats.groupBy(*by).agg(*alias_columns(coef=slope_expr)), by
    )
    return fitted_df.groupBy(*by).agg(
        *alias_columns(
            n="coalesce(sum(n), 0)",
            entities="count(*)",
            coef="max(coef)",
            se="try_divide(sqrt(sum(pow(xy - coef * xx, 2))), sum(xx))",
            ssr="abs(sum(yy - coef * xy))",
            converged="coalesce(bool_and(converged), true)",
            iterations="coalesce(max(iterations), 0)",
        )
    )
