"""Many-to-one joins that handle skewed join keys.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. That
does not hold when one side was just aggregated to one row per key, which is the usual case here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from hearthstat.functions.expressions import with_columns, is_in
from hearthstat.runtime import max_group_rows, fits_broadcast_limit, shuffle_partitions

# Expected number of sampled rows for a key at the group size limit.
_EXPECTED_SAMPLE_HITS = 200
_ID_COLUMNS = ("hh", "pid")


def order_keys_ids_first(keys: Sequence[str]) -> list[str]:
    """Move ID columns to the front of `keys` to speed up Spark's sort.

    The sort fetches full rows only when the first key ties. Waves nearly always tie, while
    high-cardinality household and person IDs rarely do.
    """
    return sorted(keys, key=lambda name: name not in _ID_COLUMNS)


def join_ids_first(
    df: DataFrame, table: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join on keys reordered by `order_keys_ids_first`, keeping a regular join's column order."""
    joined_df = df.join(table, order_keys_ids_first(on), how)
    if order_keys_ids_first(on) == list(on):
        return joined_df
    return joined_df.selectExpr(*on, f"* EXCEPT ({', '.join(on)})")


def join_lookup(
    df: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a stored lookup with unique keys, broadcasting it if small and salting otherwise.

    `table` may be filtered or aggregated, but must be no larger than its source files.
    """
    if fits_broadcast_limit(table):
        return df.join(broadcast(table), list(on), how)
    return join_many_to_one(df, table, on, how)


def join_many_to_one(
    df: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Inner, left or anti join to a table with one row per key, salting the hot keys.

    A hot key's rows are distributed across all tasks, and its row in `table` is replicated to each.
    Other keys are joined normally. Detecting hot keys costs an extra pass over the keys of `df`;
    it affects only partitioning, never the join result.
    """
    # Cast the join keys to their common types so that both sides produce the same hash.
    key_types = df.select(*on).union(table.select(*on)).dtypes
    hash_expr = f"xxhash64({', '.join(f'cast({name} AS {dtype})' for name, dtype in key_types)})"
    hot_keys = _find_hot_keys(df, hash_expr)
    if not hot_keys:
        return join_ids_first(df, table, on, how)
    num_salts_expr = (
        f"if({is_in(hash_expr, hot_keys)}, {shuffle_partitions(df.sparkSession)}, 1)"
    )
    salted_df = with_columns(df, _salt=f"spark_partition_id() % {num_salts_expr}")
    replicated_df = with_columns(
        table, _salt=f"explode(sequence(0, {num_salts_expr} - 1))"
    )
    return join_ids_first(salted_df, replicated_df, [*on, "_salt"], how).drop("_salt")


def _find_hot_keys(df: DataFrame, hash_expr: str) -> list[int]:
    """Return the hashes of the hot keys, most frequent first.

    A key is hot if its estimated row count exceeds both `max_group_rows` and the average rows per
    task. There are therefore always fewer hot keys than tasks, which bounds the result size.
    """
    max_rows = max_group_rows(df.sparkSession)
    num_partitions = shuffle_partitions(df.sparkSession)
    fraction = min(_EXPECTED_SAMPLE_HITS / max_rows, 1.0)
    counts_df = (
        df.sample(fraction=fraction, seed=0)
        .selectExpr(f"{hash_expr} AS key")
        .rollup("key")
        .count()
    )
    oversized_df = counts_df.filter(counts_df["count"] > fraction * max_rows)
    top_counts = dict(
        oversized_df.orderBy("count", ascending=False).take(num_partitions + 1)
    )
    sample_size = top_counts.pop(None, 0)
    return [
        key_hash
        for key_hash, count in top_counts.items()
        if count * num_partitions > sample_size
    ]
