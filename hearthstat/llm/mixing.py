"""Mix sources by target weight into shards of fixed-length token blocks.

Each source's documents are concatenated in pseudorandom order and split into blocks. Each output
shard samples how many of its slots each source fills. A source's slots map to a pseudorandom
permutation of its blocks, reshuffled every epoch, and are joined to the blocks on that index.
Only indexes are shuffled until `build_block_texts` joins in the text.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    collect_list,
    inline,
    lit,
    regexp_count,
    regexp_extract_all,
    struct,
    transform,
)

from hearthstat.functions.expressions import (
    array_of,
    with_columns,
    literal,
    alias_columns,
)
from hearthstat.llm import documents
from hearthstat.llm.arrays import let
from hearthstat.llm.batches import expand_ranges, mix64
from hearthstat.llm.documents import DOC_KEYS, WORD_PATTERN
from hearthstat.llm.ordering import with_row_number, with_running_total
from hearthstat.runtime import prepare_lookup, materialize

_SLOTS_PER_TASK = 65_536
_FEISTEL_ROUNDS = 4


@dataclass(frozen=True)
class SourceMixture:
    """A data mixture as three tables that join on `stream` (the source hash) and the document key.

    `sources` has each `source`, its `source_size` and its `target`; `documents` has each `doc_id`
    and its `size`. Each row of `pieces` maps `length` tokens of a document, beginning at token
    `start`, to token `offset` of the block identified by `shard` and `position`.
    """

    sources: DataFrame
    documents: DataFrame
    pieces: DataFrame


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin, in code-point order with nulls last."""
    sources = docs.select(col("source").cast("string")).distinct()
    weight = f"{array_of(literal(float(value)) for value in weight_cycle)}[int(place % {len(weight_cycle)})]"
    return with_row_number(sources, [asc_nulls_last("source")], "place").select(
        "source", *alias_columns(weight=weight)
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.5,
    max_epochs: int = 2,
    block_tokens: int = 1024,
    shard_blocks: int = 1024,
    seed: int = 0,
) -> SourceMixture:
    """Sample `budget` times the corpus word count, split by each source's `weight` in `weights`.

    A source's target is capped at `max_epochs` times its size, and the excess is redistributed by
    weight. Each source contributes exactly its rounded target, so its trailing block and its last
    sampled block may be partial. Shards hold about `shard_blocks` blocks. The result is
    deterministic for a given input and seed, regardless of partitioning.

    Null and empty texts have size 0. Null is treated as its own source, and a source without a
    weight is not sampled. Rows with the same id, source and text are treated as one document.
    """
    if min(max_epochs, block_tokens, shard_blocks) < 1 or budget < 0:
        raise ValueError("sizes must be positive, and the budget not negative")
    source_hash = alias_columns(stream="xxhash64(isnull(source), string(source))")
    word_count = (
        regexp_count(documents.text(), lit(WORD_PATTERN)).cast("long").alias("size")
    )
    doc_sizes = docs.select(
        *documents.key("source"), documents.doc_id(), "source", *source_hash, word_count
    )
    doc_sizes = materialize(with_columns(doc_sizes, source="string(source)").distinct())
    totals = doc_sizes.groupBy("stream", "source").agg(
        *alias_columns(source_size="sum(size)", n="count(*)")
    )
    source_weights = weights.groupBy(*source_hash).agg(
        *alias_columns(weight="double(max(weight))")
    )
    sources = materialize(
        with_columns(
            totals.join(source_weights, "stream", "left"), weight="nvl(weight, 0D)"
        )
    )
    sources = _with_targets(sources, budget, max_epochs)

    slots = _assign_shard_slots(sources, block_tokens, shard_blocks, seed)
    pieces = slots.join(
        _pack_blocks(doc_sizes, block_tokens, seed), ["stream", "block"]
    )
    pieces = with_columns(
        pieces.filter("offset < tokens"), length="least(length, tokens - offset)"
    )
    return SourceMixture(
        sources.select("stream", "source", "source_size", "target"),
        doc_sizes.select(*DOC_KEYS, "doc_id", "stream", "size"),
        materialize(
            pieces.select("shard", "position", "offset", *DOC_KEYS, "start", "length")
        ),
    )


def count_sampled_words(mixture: SourceMixture) -> DataFrame:
    """Count the words sampled from each document.

    Returns `doc_id`, `size`, `source_size`, `target`, `taken` (the sampled count) and `source`.
    """
    sampled_counts = mixture.pieces.groupBy(*DOC_KEYS).agg(
        F.sum("length").alias("taken")
    )
    joined = mixture.documents.join(prepare_lookup(mixture.sources), "stream").join(
        sampled_counts, DOC_KEYS, "left"
    )
    return joined.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        *alias_columns(taken="nvl(taken, 0)"),
        "source",
    )


def build_block_texts(mixture: SourceMixture, docs: DataFrame) -> DataFrame:
    """Return `shard`, `position`, `source`, `n_tokens`, `doc_ids` and `text` for each block.

    The text has one line per entry in `doc_ids`, with that document's words joined by spaces.
    """
    piece_struct = struct("shard", "position", "offset", "start", "length")
    pieces_by_doc = mixture.pieces.groupBy(*DOC_KEYS).agg(
        collect_list(piece_struct).alias("pieces")
    )
    keyed_docs = docs.select(
        *documents.key("source"), documents.doc_id(), "source", documents.text()
    )

    def extract_pieces(words: Column) -> Column:
        def with_text(piece: Column) -> Column:
            piece_words = F.slice(
                words, (piece.start + 1).cast("int"), piece.length.cast("int")
            )
            return piece.withField("text", array_join(piece_words, " "))

        return transform("pieces", with_text)

    pieces = inline(
        let(regexp_extract_all("text", lit(WORD_PATTERN), 0), extract_pieces)
    )
    parts = keyed_docs.join(prepare_lookup(pieces_by_doc), DOC_KEYS).select(
        "doc_id", "source", pieces
    )
    sorted_parts = alias_columns(
        parts="sort_array(collect_set(struct(offset, length, doc_id, text)))"
    )
    blocks = parts.groupBy("shard", "position", "source").agg(*sorted_parts)
    return with_columns(
        blocks,
        n_tokens="element_at(parts, -1).offset + element_at(parts, -1).length",
        doc_ids="parts.doc_id",
        text=r"array_join(parts.text, '\n')",
    ).drop("parts")


def permute(indexes: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through the pseudorandom permutation of 0 .. size - 1 defined by its key.

    Uses a Feistel network over the next power of four, cycle walking until the result is in range,
    so the full permutation is never held in memory.
    """
    half_widths = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    permuted = indexes.astype(np.uint64)
    pending = np.arange(len(indexes))
    while len(pending):
        half_width = half_widths[pending]
        key = keys[pending]
        mask = (1 << half_width) - 1
        left = permuted[pending] >> half_width
        right = permuted[pending] & mask
        for round_index in range(_FEISTEL_ROUNDS):
            left, right = right, left ^ mix64(mix64(key + round_index) + right) & mask
        permuted[pending] = left << half_width | right
        pending = pending[permuted[pending] >= sizes[pending]]
    return permuted.astype(np.int64)


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add `target` by water-filling: raise words per unit weight until no new source is capped."""
    cap = f"double({max_epochs} * source_size)"
    level = 0.0
    while True:
        is_capped = f"weight * {literal(level)} >= {cap}"
        remaining_budget = f"{literal(float(budget))} * sum(source_size) - sum(if({is_capped}, {cap}, 0))"
        next_level = sources.selectExpr(
            f"try_divide({remaining_budget}, sum(if({is_capped}, 0, weight)))"
        ).first()[0]
        if next_level is None or next_level <= level:
            return with_columns(
                sources, target=f"least(weight * {literal(level)}, {cap})"
            )
        level = next_level


def _pack_blocks(doc_sizes: DataFrame, block_tokens: int, seed: int) -> DataFrame:
    """Pack the documents of each `stream` into blocks, with one row per document and `block`."""
    shuffled = with_columns(
        doc_sizes.filter("size > 0"), lot=f"xxhash64({seed}, doc, version)"
    )
    # Using sqrt(n) hash buckets keeps both the rows per bucket and the buckets per source small.
    bucketed = with_columns(
        shuffled, heap=f"pmod(lot, {math.isqrt(doc_sizes.count()) + 1})"
    )
    doc_offsets = with_running_total(
        bucketed, col("size"), ["stream"], "heap", ["lot", *DOC_KEYS], "end"
    )
    blocks = f"explode(sequence((end - size) div {block_tokens}, (end - 1) div {block_tokens}))"
    piece_start = f"greatest(end - size, block * {block_tokens})"
    return with_columns(doc_offsets, block=blocks).select(
        "stream",
        "block",
        *DOC_KEYS,
        *alias_columns(
            offset=f"{piece_start} - block * {block_tokens}",
            start=f"{piece_start} - (end - size)",
            length=f"least(end, (block + 1) * {block_tokens}) - {piece_start}",
        ),
    )


def _assign_shard_slots(
    sources: DataFrame, block_tokens: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Assign a `stream`, `block` and number of `tokens` to each `position` of each `shard`.

    Each source's slots are split evenly across shard ranges (`run`), each sampled by one task.
    """
    quotas = with_columns(sources, quota="bigint(round(target))").filter("quota > 0")
    block_count_sql = f"({{}} + {block_tokens - 1}) div {block_tokens}".format
    full_epoch_slots = f"(quota div source_size) * ({block_count_sql('source_size')})"
    quotas = with_columns(
        quotas, slots=f"{full_epoch_slots} + {block_count_sql('quota % source_size')}"
    )
    n_slots = quotas.agg(F.sum("slots")).first()[0] or 1
    n_ranges = math.ceil(n_slots / max(_SLOTS_PER_TASK, shard_blocks))
    n_parts = f"least(slots, {n_ranges})"
    boundary_sql = f"bigint(cast(slots AS decimal(20)) * ({{}}) div {n_parts})".format
    shares = with_columns(quotas, part=f"explode(sequence(0, {n_parts} - 1))").select(
        "stream",
        "source_size",
        "quota",
        *alias_columns(
            run=f"(part * {n_ranges} div {n_parts} + pmod(stream, {n_ranges})) % {n_ranges}",
            first=boundary_sql("part"),
            end=boundary_sql("part + 1"),
        ),
    )
    n_shards = math.ceil(n_slots / n_ranges / shard_blocks)
    sample_range = partial(
        _sample_shard_range, n_shards=n_shards, block_tokens=block_tokens, seed=seed
    )
    schema = "shard long, position long, stream long, block long, tokens long"
    return shares.groupBy("run").applyInArrow(lambda table: sample_range(table), schema)


def _sample_shard_range(
    shares: pa.Table, n_shards: int, block_tokens: int, seed: int
) -> pa.Table:
    shares, range_id = shares.sort_by("stream"), shares["run"][0].as_py()
    stream, size, quota, next_slot, end_slot = (
        shares[name].to_numpy()
        for name in ("stream", "source_size", "quota", "first", "end")
    )
    rng = np.random.default_rng([seed, range_id])
    assignments = []
    for shard in range(n_shards):
        remaining = end_slot - next_slot
        counts = np.zeros_like(remaining)
        shard_size = -(-remaining.sum() // (n_shards - shard))
        # Sample in proportion to each source's remaining slots, and resample any overflow.
        while n_unfilled := shard_size - counts.sum():
            probabilities = (remaining - counts) / (remaining - counts).sum()
            counts = np.minimum(
                counts + rng.multinomial(n_unfilled, probabilities), remaining
            )
        source_index, slot = expand_ranges(next_slot, counts)
        shard_ids = np.full(shard_size, range_id * n_shards + shard)
        assignments.append(
            np.stack([shard_ids, rng.permutation(shard_size), source_index, slot])
        )
        next_slot = next_slot + counts
    shard, position, source_index, slot = np.concatenate(assignments, axis=1)

    stream = stream[source_index]
    size = size[source_index]
    quota = quota[source_index]
    epoch, epoch_slot = np.divmod(slot, -(-size // block_tokens))
    tokens = np.minimum(
        np.minimum(size, quota - epoch * size) - epoch_slot * block_tokens, block_tokens
    )
    # A source's trailing partial block is not permuted, so every earlier slot gets a full block.
    block = epoch_slot.copy()
    is_full = epoch_slot < size // block_tokens
    keys = mix64(mix64(stream.view(np.uint64) + seed) + epoch.view(np.uint64))
    block[is_full] = permute(
        epoch_slot[is_full], size[is_full] // block_tokens, keys[is_full]
    )
    return pa.table(
        dict(shard=shard, position=position, stream=stream, block=block, tokens=tokens)
    )
