"""Resolve chains of corrections to their final targets."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hearthstat.runtime import materialize

# Links followed per chain in each iteration, so the traversal depth grows by this factor each time.
_STRIDE = 6


def resolve_chains(links: DataFrame) -> DataFrame:
    """Return the final `target` of each `source` and the number of `hops` to it.

    `links` has one row per source. Both results are null for a chain that enters a cycle.
    Each iteration reuses the paths from the previous one (pointer jumping), so the number of
    iterations is logarithmic in the length of the longest chain.
    """
    paths = links.selectExpr("source", "target", "1L AS hops", "false AS ended")
    depth = 1
    while True:
        paths = materialize(_extend_paths(paths))
        depth = depth * _STRIDE
        # All chains shorter than `depth` are resolved. A longer one would have a suffix of exactly
        # depth - 1 hops, so if there is none, every unresolved chain leads into a cycle.
        if paths.filter(f"ended AND hops = {depth - 1}").isEmpty():
            return paths.selectExpr(
                "source",
                "if(ended, target, NULL) AS target",
                "int(if(ended, hops, NULL)) AS hops",
            )


def _extend_paths(paths: DataFrame) -> DataFrame:
    next_paths = paths.selectExpr(
        "source AS target",
        "target AS next_target",
        "hops AS next_hops",
        "ended AS next_ended",
    )
    for _ in range(_STRIDE - 1):
        paths = paths.join(next_paths, "target", "left").selectExpr(
            "source",
            "coalesce(next_target, target) AS target",
            "hops + coalesce(next_hops, 0) AS hops",
            "coalesce(next_ended, true) AS ended",
        )
    return paths
