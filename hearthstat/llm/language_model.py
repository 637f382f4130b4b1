"""Score texts with an n-gram model whose counts are stored in a log-frequency Bloom filter.

Texts are ASCII-lowercased, split into words and terminated by an end token, which also serves as
the context of the first word. Tokens and n-grams are identified by 64-bit hashes. All n-grams in
the training texts are counted, without pruning.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, explode
from xxhash import xxh3_64_intdigest

from hearthstat.functions.expressions import with_columns, alias_columns
from hearthstat.llm import documents
from hearthstat.llm.batches import (
    CHUNK_BYTES,
    as_bytes,
    expand_ranges,
    group_values_by_row,
    map_chunks,
    pack_binary,
    find_run_starts,
    runs,
    mix64,
    split_words,
    unpack_binary,
)
from hearthstat.llm.bloom import BloomFilter, assign_shards, dequantize
from hearthstat.runtime import materialize

SMOOTHING_PSEUDOCOUNT = 0.5
# Words are never empty, so the empty string is safe to use as the end token.
_END_TOKEN_HASH = xxh3_64_intdigest(b"")
_MISSING_NGRAM_KEY = 0
_GRAMS_PER_SHARD = 1_000_000
_EMPTY_SHARD = b"\0"
_SCORED_SCHEMA = "doc_id long, score double, n_tokens long, n_common long, log_counts double, rare array<long>"


class Tokens(NamedTuple):
    """Tokenized texts, each padded with an end token on both sides.

    Stores each token's row, position within its text, and index into the vocabulary of hashes.
    """

    vocabulary: np.ndarray
    codes: np.ndarray
    rows: np.ndarray
    places: np.ndarray


@dataclass(frozen=True)
class Smoothing:
    """Interpolated smoothing: each order gets `weight`, and the lower orders get `1 - weight`."""

    order: int
    weight: float
    train_tokens: int
    distinct_tokens: int

    @property
    def unigram_total(self) -> float:
        """Total token count, plus a pseudocount for each distinct token and the unknown token."""
        return self.train_tokens + SMOOTHING_PSEUDOCOUNT * (self.distinct_tokens + 1)

    def log_probabilities(self, levels: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Compute each text's log10 probability from the quantized counts per order and token.

        An n-gram's count is capped by those of its prefix and suffix, which corrects most Bloom
        filter false positives. Unseen contexts back off to the lower orders.
        """
        capped_level = levels[0]
        probability = np.minimum(
            (dequantize(capped_level) + SMOOTHING_PSEUDOCOUNT) / self.unigram_total, 1.0
        )
        starts = find_run_starts(rows)
        for level in levels[1:]:
            context_level = np.roll(capped_level, 1)
            context_level[starts] = 0
            capped_level = np.minimum(level, np.minimum(capped_level, context_level))
            ngram_prob = dequantize(capped_level) / np.maximum(
                dequantize(context_level), 1
            )
            probability += np.where(
                context_level > 0, self.weight * (ngram_prob - probability), 0
            )
        probability[starts] = 1
        return np.bincount(rows, np.log10(probability))


@dataclass(frozen=True)
class LanguageModel:
    """Materialized Bloom filter shards (`shard`, `bits`) and exact counts (`token`, `count`)."""

    shards: DataFrame
    n_shards: int
    n_hashes: int
    vocabulary: DataFrame
    smoothing: Smoothing


def fit_language_model(
    docs: DataFrame, order: int = 2, weight: float = 0.2, n_hashes: int = 5
) -> LanguageModel:
    """Count n-grams of up to `order` tokens and store them in a filter with `n_hashes` hashes.

    Counts are pre-aggregated within each chunk before the shuffle, so even the most frequent
    n-gram costs one entry per chunk, and a task holds only its shard's distinct n-grams.

    A null or empty text counts as one end token, and duplicate rows are each counted. With no
    training texts, every token has probability 1.
    """
    if order < 1 or n_hashes < 1 or not 0 <= weight < 1:
        raise ValueError("need order >= 1, n_hashes >= 1 and 0 <= weight < 1")
    texts = docs.select(documents.text())
    token_counts = map_chunks(texts, _count_tokens, "token long, count long")
    vocabulary = materialize(
        token_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )
    n_tokens, n_distinct = vocabulary.selectExpr(
        "coalesce(sum(`count`), 0)", "count(*)"
    ).first()
    n_shards = math.ceil(max(order * n_tokens, 1) / _GRAMS_PER_SHARD)

    def build_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = np.zeros(0, np.uint64)
        totals = np.zeros(0, np.int64)
        for batch in batches:
            keys = np.append(keys, unpack_binary(batch["keys"], np.uint64))
            totals = np.append(totals, unpack_binary(batch["counts"], np.uint32))
            sort_idx = np.argsort(keys)
            starts = find_run_starts(keys[sort_idx])
            keys = keys[sort_idx[starts]]
            totals = np.add.reduceat(totals[sort_idx], starts)
        bits = BloomFilter.build(keys, totals, n_hashes).bits
        yield pa.record_batch({"shard": batch["shard"][:1], "bits": [bits.tobytes()]})

    count_ngrams = partial(_count_ngrams, order=order, n_shards=n_shards)
    partial_counts = map_chunks(
        texts, count_ngrams, "shard long, keys binary, counts binary"
    )
    shards = materialize(
        partial_counts.groupBy("shard").applyInArrow(
            build_shard, "shard long, bits binary"
        )
    )
    smoothing = Smoothing(order, weight, n_tokens, n_distinct)
    return LanguageModel(shards, n_shards, n_hashes, vocabulary, smoothing)


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    max_filter_bytes: int = 256_000_000,
    max_common_tokens: int = 4_000_000,
) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `base_score` and `score` for each document.

    `score` is the model's log10 probability. The Bloom filter is broadcast if it fits within
    `max_filter_bytes`; otherwise lookups are shuffled to its shards, with the same result.

    `base_score` is the baseline log10 probability, from exact unigram counts with add-0.5
    smoothing. Tokens with a relative frequency of at least `1 / max_common_tokens` are broadcast,
    and the rest are looked up with a join.

    A null or empty text counts as one end token. Each input row produces one output row.
    """
    smoothing = model.smoothing
    sc = docs.sparkSession.sparkContext
    common_tokens = model.vocabulary.filter(
        col("count") >= smoothing.train_tokens / max_common_tokens
    )
    common_tokens = sc.broadcast(
        common_tokens.toArrow().sort_by("token").combine_chunks()
    )

    def build_score_columns(
        doc_ids: pa.Array, tokens: Tokens, levels: np.ndarray
    ) -> list:
        scores = smoothing.log_probabilities(levels, tokens.rows)
        return [doc_ids, scores, *_summarize_common_tokens(tokens, common_tokens.value)]

    can_broadcast = (
        model.shards.agg(F.sum(F.length("bits"))).first()[0] or 0
    ) <= max_filter_bytes
    probe = _probe_broadcast if can_broadcast else _probe_shards
    scored = probe(
        docs.select(documents.doc_id(), documents.text()), model, build_score_columns
    )
    indexed = materialize(with_columns(scored, row="monotonically_increasing_id()"))

    rare_tokens = indexed.select("row", explode("rare").alias("token")).join(
        model.vocabulary, "token"
    )
    rare_aggs = alias_columns(
        n_rare="count(*)",
        rare_logs=f"sum(log10(`count` / {SMOOTHING_PSEUDOCOUNT}D + 1))",
    )
    unseen_log_prob = math.log10(SMOOTHING_PSEUDOCOUNT / smoothing.unigram_total)
    return indexed.join(
        rare_tokens.groupBy("row").agg(*rare_aggs), "row", "left"
    ).select(
        "doc_id",
        "n_tokens",
        *alias_columns(
            n_known="n_common + coalesce(n_rare, 0)",
            base_score=f"log_counts + coalesce(rare_logs, 0) + n_tokens * {unseen_log_prob!r}D",
        ),
        "score",
    )


def tokenize(texts: pa.Array) -> Tokens:
    """Tokenize texts. The token at position 0 of each text only provides context for the next."""
    words = split_words(pc.ascii_lower(texts))
    lengths = np.bincount(words.rows, minlength=len(texts)) + 2
    rows, positions = expand_ranges(np.zeros_like(lengths), lengths)
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, as_bytes(words.vocabulary)), np.uint64
    )
    codes = np.full(len(rows), len(word_hashes))
    codes[np.arange(len(words.rows)) + 2 * words.rows + 1] = words.codes
    return Tokens(
        np.append(word_hashes, np.uint64(_END_TOKEN_HASH)), codes, rows, positions
    )


def compute_ngram_keys(tokens: Tokens, order: int) -> np.ndarray:
    """Hash the n-gram of each order ending at each token, or use `_MISSING_NGRAM_KEY` if none."""
    keys = [tokens.vocabulary[tokens.codes]]
    for length in range(2, order + 1):
        ngram_keys = mix64(np.roll(keys[-1], 1)) + keys[0]
        keys.append(
            np.where(tokens.places >= length - 1, ngram_keys, _MISSING_NGRAM_KEY)
        )
    return np.stack(keys)


def _count_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys = np.sort(keys)
    starts = find_run_starts(keys)
    return keys[starts], np.diff(starts, append=len(keys))


def _count_tokens(chunk: pa.RecordBatch) -> list:
    tokens = tokenize(chunk["text"])
    return [
        tokens.vocabulary.view(np.int64),
        np.bincount(tokens.codes[tokens.places > 0]),
    ]


def _count_ngrams(chunk: pa.RecordBatch, order: int, n_shards: int) -> list:
    tokens = tokenize(chunk["text"])
    keys = compute_ngram_keys(tokens, order)
    keys, counts = _count_keys(keys[(keys != _MISSING_NGRAM_KEY) & (tokens.places > 0)])
    shards = assign_shards(keys, n_shards)
    starts = find_run_starts(shards)
    return [
        shards[starts],
        pack_binary(keys, starts),
        pack_binary(counts.astype(np.uint32), starts),
    ]


def _summarize_common_tokens(tokens: Tokens, common_tokens: pa.Table) -> list:
    """Return per-text total and common token counts, summed common log counts, and rare tokens."""
    common_hashes = common_tokens["token"].to_numpy()
    hashes = tokens.vocabulary.view(np.int64)
    counts = np.zeros(len(hashes), np.int64)
    if len(common_hashes):
        idx = np.searchsorted(common_hashes[:-1], hashes)
        counts = np.where(
            common_hashes[idx] == hashes, common_tokens["count"].to_numpy()[idx], 0
        )
    rows = tokens.rows[tokens.places > 0]
    codes = tokens.codes[tokens.places > 0]
    n_tokens = np.bincount(rows)
    rare_idx = np.flatnonzero((counts == 0)[codes])
    return [
        n_tokens,
        n_tokens - np.bincount(rows[rare_idx], minlength=len(n_tokens)),
        np.bincount(rows, np.log10(counts / SMOOTHING_PSEUDOCOUNT + 1)[codes]),
        group_values_by_row(rows[rare_idx], hashes[codes[rare_idx]], len(n_tokens)),
    ]


def _probe_broadcast(
    texts: DataFrame, model: LanguageModel, describe: Callable
) -> DataFrame:
    """Apply `describe` to each chunk of texts, broadcasting the Bloom filter to avoid a shuffle."""
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(
        vars(_collect_bloom_filter(model))
    )
    order = model.smoothing.order

    def score_chunk(chunk: pa.RecordBatch) -> list:
        tokens = tokenize(chunk["text"])
        bloom_filter = BloomFilter(**broadcast_filter.value)
        levels = [bloom_filter.levels(tokens.vocabulary)[tokens.codes]]
        levels += map(bloom_filter.levels, compute_ngram_keys(tokens, order)[1:])
        return describe(chunk["doc_id"], tokens, np.stack(levels))

    return map_chunks(texts, score_chunk, _SCORED_SCHEMA)


def _collect_bloom_filter(model: LanguageModel) -> BloomFilter:
    bits_by_shard = dict(model.shards.toLocalIterator(prefetchPartitions=True))
    return BloomFilter.of(
        [bits_by_shard.get(shard, _EMPTY_SHARD) for shard in range(model.n_shards)],
        model.n_hashes,
    )


def _probe_shards(
    texts: DataFrame, model: LanguageModel, describe: Callable
) -> DataFrame:
    """Apply `describe` to each chunk of texts, using distributed lookups on the filter shards.

    Each chunk sends one request row of distinct keys per shard and receives one byte per key. Rows
    are assigned to chunks regardless of content, so duplicates and frequent n-grams cause no skew.
    """
    order = model.smoothing.order
    n_shards = model.n_shards
    salt_expr = "xxhash64(monotonically_increasing_id())"
    salted = materialize(
        with_columns(texts, lot=salt_expr, size="octet_length(text) + 8")
    )
    n_chunks = (salted.agg(F.sum("size")).first()[0] or 0) // CHUNK_BYTES + 1
    chunks = salted.select(
        *alias_columns(chunk=f"pmod(lot, {n_chunks})"), *texts.columns
    ).groupBy("chunk")

    def build_requests(chunk: pa.Table) -> pa.Table:
        keys, _ = _count_keys(
            compute_ngram_keys(tokenize(chunk["text"].combine_chunks()), order).ravel()
        )
        shards = assign_shards(keys, n_shards)
        starts = find_run_starts(shards)
        chunk_ids = pa.repeat(chunk["chunk"][0], len(starts))
        return pa.table(
            {
                "shard": shards[starts],
                "asker": chunk_ids,
                "keys": pack_binary(keys, starts),
            }
        )

    def score_chunk(chunk: pa.Table, responses: pa.Table) -> pa.Table:
        tokens = tokenize(chunk["text"].combine_chunks())
        _, inverse_idx = np.unique(
            compute_ngram_keys(tokens, order).ravel(), return_inverse=True
        )
        levels = unpack_binary(responses.sort_by("shard")["levels"], np.int8)[
            inverse_idx
        ].reshape(order, -1)
        names = [field.split()[0] for field in _SCORED_SCHEMA.split(", ")]
        return pa.table(describe(chunk["doc_id"], tokens, levels), names=names)

    requests = chunks.applyInArrow(
        build_requests, "shard long, asker long, keys binary"
    )
    combined = model.shards.unionByName(requests, allowMissingColumns=True).repartition(
        "shard"
    )
    responses = combined.sortWithinPartitions(
        "shard", asc_nulls_first("asker")
    ).mapInArrow(
        partial(_lookup_levels, n_hashes=model.n_hashes),
        "shard long, asker long, levels binary",
    )
    return chunks.cogroup(responses.groupBy("asker")).applyInArrow(
        score_chunk, _SCORED_SCHEMA
    )


def _lookup_levels(
    batches: Iterator[pa.RecordBatch], n_hashes: int
) -> Iterator[pa.RecordBatch]:
    """Look up `levels` for each request's `keys`. A shard's `bits` must precede its requests."""
    current_shard = None
    for batch in batches:
        for run in runs(batch["shard"].to_numpy()):
            rows = batch[run]
            if (shard := rows["shard"][0].as_py()) != current_shard:
                bits = rows["bits"][0].as_py()
                current_shard = shard
                bloom_filter = BloomFilter.of([bits or _EMPTY_SHARD], n_hashes)
                rows = rows[1:] if bits else rows
            if len(rows):
                key_counts = pc.binary_length(rows["keys"]).to_numpy() // 8
                levels = bloom_filter.levels(unpack_binary(rows["keys"], np.uint64))
                levels_by_request = pack_binary(
                    levels, np.cumsum(key_counts) - key_counts
                )
                yield rows.select(["shard", "asker"]).append_column(
                    "levels", levels_by_request
                )
