"""Scalable connected components using randomised graph contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from hearthstat.functions.expressions import alias_columns
from hearthstat.runtime import materialize, release


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the `component` of each `node` in an edge list with columns `a` and `b`.

    Each round assigns every node a representative: the minimum of itself and its neighbours under
    a new pseudorandom ordering. This removes a constant fraction of nodes even in a long chain, so
    the number of rounds is logarithmic (Bögeholz, Brand and Todor, 2020). A high-degree node costs
    only a partial aggregation and a join to a materialized table, where Spark handles the skew.
    Self-loops are ignored.
    """
    edges, mappings = _deduplicate_edges(edges), []
    while not edges.isEmpty():
        candidates = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, choice)"
        )
        representative = alias_columns(
            component=f"min_by(choice, xxhash64({len(mappings)}, choice))"
        )
        mapping = materialize(candidates.groupBy("node").agg(*representative))
        relabelled = edges.join(mapping.toDF("a", "new_a"), "a").join(
            mapping.toDF("b", "new_b"), "b"
        )
        contracted = _deduplicate_edges(
            relabelled.select(*alias_columns(a="new_a", b="new_b"))
        )
        release(edges)
        edges = contracted
        mappings.append(mapping)
    labels = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        joined = mapping.join(labels.toDF("component", "final"), "component", "left")
        labels = joined.select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    normalized = edges.filter("a != b").select(
        *alias_columns(a="least(a, b)", b="greatest(a, b)")
    )
    return materialize(normalized.distinct())
