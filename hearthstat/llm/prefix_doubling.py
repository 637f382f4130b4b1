"""Build a generalized suffix array and longest common prefix (LCP) array using only DataFrames.

Each prefix-doubling round ranks pairs of adjacent, already ranked substrings, doubling the prefix
length by which suffixes are sorted. A suffix with a unique rank is not ranked again, and a sequence
leaves the loop once all its suffixes are resolved. A suffix's sort key is its rank array, `names`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    lag,
    lead,
    lit,
    struct,
    when,
)

from hearthstat.functions.expressions import with_columns, alias_columns
from hearthstat.llm.ordering import with_monotonic_id, with_row_number
from hearthstat.operators.relational import union_by_name
from hearthstat.runtime import materialize


def suffix_array(symbols: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add each suffix's sorted index (`place`) and LCP length with the previous suffix (`shared`).

    `symbols` has a `symbol` of type long for each consecutive `position` of each sequence, keyed by
    the `by` columns. Suffixes end at the end of their sequence, and ties are broken by the sequence
    key. Other columns are preserved.
    """
    suffixes = with_row_number(
        _rank_prefixes(symbols, by), ["names", *by, "position"], "place"
    )
    lcp_ends = _compute_irreducible_lcp_ends(suffixes, by)
    position_window = Window.partitionBy(*by).orderBy("position")
    lcp = greatest(F.max("reach").over(position_window) - col("position"), lit(0))
    with_lcp_ends = suffixes.join(lcp_ends, [*by, "position"], "left")
    return with_lcp_ends.select(*symbols.columns, "place", lcp.alias("shared"))


def _rank_prefixes(symbols: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add `names`, whose entry k is the lexicographic rank of the suffix's first 2**k symbols."""
    sequence_window = Window.partitionBy(*by)
    position_window = sequence_window.orderBy("position")
    suffixes = with_columns(
        symbols,
        names="array(symbol)",
        tied="true",
        before=lag("symbol").over(position_window),
        remaining=F.max("position").over(sequence_window) - col("position") + 1,
    )
    resolved, prefix_length = [], 1
    while True:
        next_ranks = when(
            col("tied"), lead("names", prefix_length).over(position_window)
        )
        suffixes = with_columns(
            suffixes, own="element_at(names, -1)", follower=next_ranks
        )
        suffixes = materialize(
            with_columns(suffixes, busy=count("follower").over(sequence_window) > 0)
        )
        resolved.append(suffixes.filter("NOT busy"))
        unresolved = suffixes.filter("follower IS NOT NULL")
        if unresolved.isEmpty():
            return union_by_name(resolved).drop("tied", "own", "follower", "busy")
        pair_cols = ["own", "follower"]
        pair_ranks = with_monotonic_id(
            unresolved.groupBy(*pair_cols).count(), pair_cols, "name"
        )
        reranked = with_columns(
            unresolved.join(pair_ranks, pair_cols),
            names="array_append(names, name)",
            tied="`count` > 1",
        )
        unchanged = suffixes.filter("busy AND follower IS NULL")
        suffixes = unchanged.unionByName(reranked.drop("name", "count"))
        prefix_length = 2 * prefix_length


def _compute_irreducible_lcp_ends(suffixes: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the end position (`reach`) of each irreducible LCP between adjacent suffixes.

    An LCP is reducible if both suffixes are preceded by the same symbol: it ends at the same
    position as the LCP of the two suffixes starting one symbol earlier, so needs no comparison.
    Irreducible LCPs sum to O(n log n) symbols (Kärkkäinen, Manzini and Puglisi, 2009), and the
    prefix ranks already bound each length within a factor of two.
    """
    prev_suffix = struct(*by, "position", "names", "before", "remaining").alias("other")
    adjacent_pairs = suffixes.join(
        suffixes.select((col("place") + 1).alias("place"), prev_suffix), "place"
    )
    irreducible = with_columns(
        adjacent_pairs.filter(
            "symbol = other.names[0] AND (before = other.before) IS NOT TRUE"
        ),
        levels="size(filter(names, (name, k) -> name = get(other.names, k)))",
        shortest="least(remaining, other.remaining)",
    )
    lcp_bounds = with_columns(
        irreducible,
        at_least="int(least(pow(2, levels - 1), shortest))",
        at_most="int(least(pow(2, levels) - 1, shortest))",
    )
    probes = lcp_bounds.select(
        *by,
        "position",
        "at_most",
        col("other").dropFields("names").alias("other"),
        *alias_columns(step="explode(sequence(at_least - 1, at_most - 1))"),
    )
    for side, col_prefix in (("ours", ""), ("theirs", "other.")):
        probe_position = expr(f"{col_prefix}position + step").alias("position")
        keyed_probes = probes.withColumn(
            "cell", struct(*(col_prefix + name for name in by), probe_position)
        )
        symbol_lookup = suffixes.select(
            struct(*by, "position").alias("cell"), *alias_columns(**{side: "symbol"})
        )
        probes = keyed_probes.join(symbol_lookup, "cell")
    lcp_end = alias_columns(reach="position + min(if(ours = theirs, at_most, step))")
    return probes.groupBy(*by, "position").agg(*lcp_end)
