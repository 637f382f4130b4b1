"""Distributed suffix sorting over multiple sequences using the difference cover modulo 3.

Implements DC3 (Kärkkäinen, Sanders and Burkhardt, 2006) with a distributed sort for each step.
Two of every three positions are sampled. Their symbol triples are sorted and ranked, and the ranks
form a shorter text whose suffixes are sorted recursively. Any two suffixes reach sampled positions
after a common offset of one or two symbols, which allows the remaining suffixes to be merged in.

Rows keep their original position throughout: at recursion depth d, neighbours are 3**d apart.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead

from hearthstat.functions.expressions import array_of, with_columns, alias_columns
from hearthstat.runtime import materialize

_POSITION_KEYS = ["sequence", "position"]
_END_SENTINEL = -1


def rank_suffixes(symbols: DataFrame, depth: int) -> DataFrame:
    """Rank suffixes by their first `depth` symbols, returning `sequence`, `position` and `rank`.

    `symbols` has a `symbol` of any sortable type for each `position` (zero-based int) of each
    `sequence` (long). Suffixes sharing a prefix of `depth` symbols are adjacent in rank order. If
    no sequence is longer than `depth`, the rank is exactly the number of smaller suffixes.
    """
    rank_symbols, _ = _assign_rank_symbols(symbols, ["symbol"])
    partial_ranks = _compute_partial_ranks(rank_symbols, 1, depth).repartition(
        "sequence"
    )
    return partial_ranks.groupBy(*_POSITION_KEYS).agg(F.sum("rank").alias("rank"))


def _compute_partial_ranks(symbols: DataFrame, stride: int, depth: int) -> DataFrame:
    """Return one or two rows per suffix, whose `rank` values sum to the suffix's rank."""
    residue = f"int(position div {stride} % 3)"
    triples = with_columns(
        symbols, second=_lead("symbol", 1, stride), third=_lead("symbol", 2, stride)
    )
    rank_symbols, has_ties = _assign_rank_symbols(
        triples.filter(f"{residue} > 0"), ["symbol", "second", "third"]
    )
    if has_ties and 3 * stride < depth:
        sample_ranks = _compute_partial_ranks(rank_symbols, 3 * stride, depth)
    else:
        sample_ranks = rank_symbols.withColumnRenamed("symbol", "rank")
    combined = symbols.unionByName(sample_ranks, allowMissingColumns=True).repartition(
        "sequence"
    )
    ranked = combined.groupBy(*_POSITION_KEYS).agg(
        *alias_columns(symbol="max(symbol)", rank="sum(rank)")
    )
    return _merge_suffix_ranks(with_columns(ranked, residue=residue), stride)


def _merge_suffix_ranks(ranked: DataFrame, stride: int) -> DataFrame:
    """Merge residue-0 suffixes with the sampled suffixes, whose `rank` is relative to the sample.

    Residue 0 is sorted once with residue 1, by one symbol and the next rank, and once with
    residue 2, by two symbols and the following rank. This gives each suffix the number of smaller
    suffixes in every other residue class.
    """
    with_leads = with_columns(
        ranked,
        second=_lead("symbol", 1, stride),
        next_rank=_lead("rank", 1, stride),
        last_rank=_lead("rank", 2, stride),
    )
    paired = with_columns(
        with_leads, partner="explode(if(residue = 0, array(1, 2), array(residue)))"
    )
    keyed = with_columns(
        paired,
        second="if(partner = 1, 0, second)",
        rest="if(partner = 1, next_rank, last_rank)",
        kind="2 * (partner - 1) + int(residue > 0)",
    )
    counts, _ = _count_smaller(
        keyed, ["partner", "symbol", "second", "rest"], 4, ["rank"]
    )
    partial_rank_expr = """CASE kind
        WHEN 0 THEN smaller_0 + smaller_1 WHEN 1 THEN rank + smaller_0
        WHEN 2 THEN smaller_3 ELSE rank + smaller_2 END"""
    return counts.select(*_POSITION_KEYS, *alias_columns(rank=partial_rank_expr))


def _lead(column: str, offset: int, stride: int) -> Column:
    window = Window.partitionBy("sequence", col("position") % stride).orderBy(
        "position"
    )
    return lead(column, offset, _END_SENTINEL).over(window)


def _assign_rank_symbols(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, bool]:
    """Return each position's zero-based rank by `keys` as `symbol`, and whether there are ties."""
    counts, has_ties = _count_smaller(with_columns(df, kind="0"), keys, 1, [])
    return counts.select(*_POSITION_KEYS, *alias_columns(symbol="smaller_0")), has_ties


def _count_smaller(
    df: DataFrame, keys: Sequence[str], n_kinds: int, extra_columns: Sequence[str]
) -> tuple[DataFrame, bool]:
    """Add `smaller_k`, the number of rows of `kind` k with smaller keys, and report any ties.

    Range partitioning includes the position keys so that even a hot key is spread across tasks.
    Each task counts within its partition, and one summary row per partition provides the offsets
    that turn local counts into global counts.
    """
    carried = [*_POSITION_KEYS, "kind", *extra_columns]
    counters = [f"smaller_{k}" for k in range(n_kinds)]
    partitioned = df.select(*carried, *keys).repartitionByRange(*keys, *_POSITION_KEYS)
    ordered = partitioned.sortWithinPartitions(*keys)
    placeholders = alias_columns(
        part="0L", tied="true", key="''", **dict.fromkeys(counters, "0L")
    )
    schema = ordered.select(*carried, *placeholders).schema.toNullable()
    count_partition = partial(
        _count_smaller_in_partition, keys=keys, carried=carried, counters=counters
    )
    local_counts = materialize(ordered.mapInArrow(count_partition, schema))

    local_rank = " + ".join(counters)
    summary_exprs = alias_columns(
        first_key=f"min_by(key, {local_rank}) FILTER (WHERE key IS NOT NULL)",
        last_key=f"max_by(key, {local_rank}) FILTER (WHERE key IS NOT NULL)",
        sizes=array_of(f"count_if(kind = {k})" for k in range(n_kinds)),
        below_last=array_of(f"max({name})" for name in counters),
        tied="bool_or(tied)",
    )
    summaries = sorted(local_counts.groupBy("part").agg(*summary_exprs).collect())
    n_partitions = summaries[-1].part + 1 if summaries else 1
    offsets, below_first = np.zeros((2, n_partitions, n_kinds), np.int64)
    totals = np.zeros(n_kinds, np.int64)
    below_last = None
    last_key = None
    has_ties = False
    for summary in summaries:
        has_boundary_tie = summary.first_key == last_key
        offsets[summary.part], below_first[summary.part] = totals, (
            below_last if has_boundary_tie else totals
        )
        below_last = (
            totals + summary.below_last
            if any(summary.below_last)
            else below_first[summary.part]
        )
        totals = totals + summary.sizes
        last_key = summary.last_key
        has_ties |= summary.tied or has_boundary_tie

    def lookup_by_partition(values: np.ndarray) -> str:
        return f"{array_of(f'{value}L' for value in values)}[int(part)]"

    global_count_exprs = {
        name: f"if({local_rank} = 0, {lookup_by_partition(below_first[:, k])}, {lookup_by_partition(offsets[:, k])} + {name})"
        for k, name in enumerate(counters)
    }
    return with_columns(local_counts, **global_count_exprs), has_ties


def _count_smaller_in_partition(
    batches: Iterator[pa.RecordBatch],
    keys: Sequence[str],
    carried: Sequence[str],
    counters: Sequence[str],
) -> Iterator[pa.RecordBatch]:
    totals = below_last = np.zeros(len(counters), np.int64)
    last_key = None
    for batch in batches:
        is_tied = np.ones(len(batch), bool)
        boundary_keys = [
            repr([batch[key][idx].as_py() for key in keys]) for idx in (0, -1)
        ]
        is_tied[0], last_key = boundary_keys[0] == last_key, boundary_keys[1]
        for key in keys:
            is_tied[1:] &= pc.equal(batch[key][1:], batch[key][:-1]).to_numpy(
                zero_copy_only=False
            )
        kind_mask = batch["kind"].to_numpy()[:, None] == np.arange(len(counters))
        prefix_counts = totals + np.cumsum(kind_mask, axis=0) - kind_mask
        smaller_counts = np.maximum.accumulate(
            np.where(is_tied[:, None], below_last, prefix_counts)
        )
        totals = prefix_counts[-1] + kind_mask[-1]
        below_last = smaller_counts[-1]
        # Only a batch's first and last keys are needed to detect ties across partitions.
        key_column = np.full(len(batch), None)
        key_column[[0, -1]] = boundary_keys
        partition_ids = np.full(len(batch), TaskContext.get().partitionId())
        columns = [
            *batch.select(carried).columns,
            partition_ids,
            is_tied,
            key_column,
            *smaller_counts.T,
        ]
        yield pa.record_batch(
            columns, names=[*carried, "part", "tied", "key", *counters]
        )
