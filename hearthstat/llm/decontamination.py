"""Detect exact and approximate benchmark matches in documents using q-gram filtering.

By the q-gram lemma, a text within k edits of a passage of m characters shares at least
m + 1 - q(k + 1) of its q-grams, on k + 1 adjacent diagonals. Shared q-grams are therefore counted
in overlapping bands of diagonals, and only bands that reach this bound are aligned (Rasmussen,
Stoye and Myers, 2006). The filter has no false negatives, and alignment removes all false
positives. Items too short for that bound are matched exactly using a trie.

The benchmark index is broadcast, so documents are checked during the scan without a shuffle.
Only a benchmark too large for one index requires multiple passes and a join of their results.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, pmod, struct, xxhash64

from hearthstat.functions.expressions import with_columns, alias_columns
from hearthstat.llm import documents
from hearthstat.llm.batches import (
    as_bytes,
    broadcast,
    chunked_udf,
    expand_ranges,
    group_values_by_row,
    find_run_starts,
)
from hearthstat.llm.documents import DOC_KEYS
from hearthstat.operators.relational import union_by_name
from hearthstat.runtime import materialize

_CHAR_BATCH_SIZE = 2**17
_HITS_AT_ONCE = 2**18
_BAND_BATCH_SIZE = 4096
_TEXT_SEPARATOR = 0
_MATCHES_SCHEMA = "array<struct<item_id: long, edits: long>>"


@dataclass(frozen=True)
class MatchConfig:
    """Matching thresholds for detecting benchmark contamination.

    Texts are lowercased, and each run of non-alphanumeric characters is collapsed to one space.
    Each item is split into sliding windows of `passage` characters with step `stride`, plus one
    aligned to its end; a shorter item is a single passage. A document is contaminated if it has a
    substring within `edits` of a passage. Items shorter than `min_item` could match approximately
    by chance, so they must match exactly and on word boundaries.
    """

    passage: int = 64
    stride: int = 1
    error_rate: float = 0.08
    q: int = 9
    min_item: int = 32

    def __post_init__(self) -> None:
        if not (
            0 < self.q <= self.min_item <= self.passage
            and 0 < self.stride <= self.passage
        ):
            raise ValueError(
                "need 0 < q <= min_item <= passage and 0 < stride <= passage"
            )
        if min(map(self.shared_grams, range(self.min_item, self.passage + 1))) < 1:
            raise ValueError(
                "q is too long for this error rate: a match might share no q-gram"
            )

    def edits(self, length: int | np.ndarray) -> np.ndarray:
        """Return the maximum Levenshtein distance allowed for a passage of this length."""
        return np.floor(self.error_rate * np.asarray(length)).astype(np.int64)

    def shared_grams(self, length: int | np.ndarray) -> np.ndarray:
        """Return the minimum number of q-grams a match shares with a passage of this length."""
        return length + 1 - self.q * (self.edits(length) + 1)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    max_index_chars: int = 2_000_000,
) -> DataFrame:
    """Return `doc_id`, `contaminated`, the matched `item_ids` and `min_edits` for each document.

    `benchmark` has columns `item_id` and `text`. If it exceeds `max_index_chars`, it is split into
    shards of about that size and searched in one pass per shard, with the same result. Null or
    empty texts and items never match, and duplicate rows or items do not affect the matches.
    A null `item_id` is reported as null.
    """
    return _with_matches(docs, benchmark, matching, max_index_chars).select(
        *alias_columns(
            doc_id="bigint(row.doc_id)",
            contaminated="size(matches) > 0",
            item_ids="sort_array(array_distinct(matches.item_id))",
            min_edits="int(array_min(matches.edits))",
        )
    )


def drop_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    max_index_chars: int = 2_000_000,
) -> DataFrame:
    """Drop the rows that `find_leaks` flags as contaminated, preserving all columns."""
    docs_with_matches = _with_matches(docs, benchmark, matching, max_index_chars)
    return docs_with_matches.filter("size(matches) = 0").select("row.*")


def _with_matches(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig, max_chars: int
) -> DataFrame:
    """Return each document as struct `row` with its `matches` (`item_id` and minimum `edits`)."""
    items = benchmark.select(col("item_id").cast("long"), documents.text()).distinct()
    n_shards = max(
        math.ceil((items.agg(F.sum(F.length("text"))).first()[0] or 0) / max_chars), 1
    )

    def match_shard(shard: int) -> Column:
        shard_items = items.filter(
            pmod(xxhash64("item_id", "text"), n_shards) == shard
        ).toArrow()
        index = _QGramIndex(
            shard_items["item_id"].combine_chunks(),
            as_bytes(shard_items["text"]),
            matching,
        )
        search = partial(_find_matches, index=broadcast(docs.sparkSession, index))
        return chunked_udf(search, _MATCHES_SCHEMA)(documents.text())

    if n_shards == 1:
        return docs.select(struct("*").alias("row"), match_shard(0).alias("matches"))
    all_matches = union_by_name(
        materialize(
            docs.select(*documents.key(), explode(match_shard(shard)).alias("match"))
        )
        for shard in range(n_shards)
    )
    doc_matches = all_matches.groupBy(*DOC_KEYS).agg(
        collect_set("match").alias("matches")
    )
    return with_columns(
        documents.join_doc_results(docs, doc_matches),
        matches="coalesce(matches, array())",
    )


def _find_matches(texts: pa.Array, index: Broadcast) -> pa.Array:
    rows, items, edits = index.value.search(as_bytes(texts))
    matches = pa.record_batch(
        {"item_id": index.value.item_ids.take(items), "edits": edits}
    )
    return group_values_by_row(rows, matches.to_struct_array(), len(texts))


class _QGramIndex:
    """Inverted q-gram index over the concatenated benchmark items, with passage offsets."""

    def __init__(
        self, item_ids: pa.Array, texts: Sequence[bytes], matching: MatchConfig
    ):
        self.item_ids = item_ids
        self.matching = matching
        self.folding = _build_case_folding_table()
        self.half_band = int(matching.edits(matching.passage)) + 1
        self.chars, starts, ends = self._normalize(texts)
        long_enough = ends - starts >= matching.min_item
        self.short = _Trie(
            self.chars, starts, ends, np.flatnonzero(~long_enough & (ends > starts))
        )
        max_offsets = np.maximum(ends - starts - matching.passage, 0)
        passage_counts = np.where(
            long_enough, -(-max_offsets // matching.stride) + 1, 0
        )
        self.item, passage_idx = expand_ranges(
            np.zeros_like(passage_counts), passage_counts
        )
        self.start = starts[self.item] + np.minimum(
            passage_idx * matching.stride, max_offsets[self.item]
        )
        self.end = np.minimum(self.start + matching.passage, ends[self.item])

        item_idx, positions = expand_ranges(
            starts, (ends - starts - matching.q + 1) * long_enough
        )
        hashes = _hash_qgrams(self.chars, matching.q)[positions]
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.places = positions[order]
        self.needed = np.zeros(len(self.chars), np.int16)
        lengths = np.minimum(ends - starts, matching.passage)
        self.needed[positions] = matching.shared_grams(lengths)[item_idx]
        self.shift = 64 - (4 * len(positions) + 1).bit_length()
        slots = (self.hashes >> self.shift).view(np.int64)
        slot_sizes = np.bincount(slots, minlength=2 ** (64 - self.shift))
        self.first_of_slot = np.append(0, np.cumsum(slot_sizes)).astype(np.int32)

    def search(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the row, item and minimum edit distance of each matching text-item pair."""
        chars, starts, ends = self._normalize(texts)
        match_batches = [np.empty((0, 3), np.int64), *self.short.search(chars, starts)]
        for text_pos, benchmark_pos in self._hits(chars, 0, len(chars)):
            bands = self._promising_bands(text_pos, benchmark_pos, starts)
            for offset in range(0, len(bands), _BAND_BATCH_SIZE):
                row, passage, low = bands[offset : offset + _BAND_BATCH_SIZE].T
                edits = self._align(chars, starts[row], ends[row], passage, low)
                is_match = edits <= self.matching.edits(
                    self.end[passage] - self.start[passage]
                )
                match_batches.append(
                    np.column_stack([row, self.item[passage], edits])[is_match]
                )
        matches = np.unique(np.concatenate(match_batches), axis=0)
        return matches[find_run_starts(matches[:, 0] << 32 | matches[:, 1])].T

    def _normalize(
        self, texts: Sequence[bytes]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the concatenated normalized code points and each text's start and end offsets."""
        decoded = [text.decode(errors="replace") for text in texts]
        joined = "\0".join(["", *decoded, ""])
        chars = self.folding[np.frombuffer(joined.encode("utf-32-le"), "<u4")]
        chars[np.cumsum([0, *(len(text) + 1 for text in decoded)])] = _TEXT_SEPARATOR
        chars = chars[
            np.append(True, (chars[1:] != ord(" ")) | (chars[:-1] > ord(" ")))
        ]
        separators = np.flatnonzero(chars == _TEXT_SEPARATOR)
        return (
            chars,
            separators[:-1] + 1,
            separators[1:] - (chars[separators[1:] - 1] == ord(" ")),
        )

    def _hits(
        self, chars: np.ndarray, start: int, end: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the text and benchmark positions of shared q-grams in bounded chunks.

        Chunks overlap by the length of a match so that none is lost at a boundary.
        """
        overlap = self.matching.passage + self.half_band
        can_split = end - start > 2 * overlap + 2
        if end - start <= _CHAR_BATCH_SIZE or not can_split:
            hashes = _hash_qgrams(chars[start:end], self.matching.q)
            slots = (hashes >> self.shift).view(np.int64)
            slot_starts = self.first_of_slot[slots]
            counts = self.first_of_slot[1:][slots] - slot_starts
            if counts.sum() <= _HITS_AT_ONCE or not can_split:
                nonempty = np.flatnonzero(counts)
                range_idx, entry_idx = expand_ranges(
                    slot_starts[nonempty], counts[nonempty]
                )
                text_pos = nonempty[range_idx]
                hit_idx = np.flatnonzero(self.hashes[entry_idx] == hashes[text_pos])
                yield start + text_pos[hit_idx], self.places[entry_idx[hit_idx]]
                return
        middle = (start + end - overlap) // 2
        yield from self._hits(chars, start, middle + overlap)
        yield from self._hits(chars, middle, end)

    def _promising_bands(
        self, text_pos: np.ndarray, place: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """Return the row, passage and lowest diagonal of each band with enough shared q-grams."""
        matching = self.matching
        width = 2 * self.half_band
        n_chars = len(self.chars)
        bands = [np.empty((0, 3), np.int64)]
        for phase in (0, self.half_band):
            keys = np.sort((text_pos - place + n_chars + phase) // width << 32 | place)
            first_pos = keys & 0xFFFFFFFF
            # Index of the hit that reaches the q-gram threshold when counting from each hit.
            last_idx = np.arange(len(keys)) + self.needed[first_pos] - 1
            span = keys[np.minimum(last_idx, len(keys) - 1)] - keys
            candidates = np.flatnonzero(
                (span <= matching.passage - matching.q) & (last_idx < len(keys))
            )
            first_passage = np.searchsorted(
                self.end, first_pos[candidates] + span[candidates] + matching.q
            )
            stop_passage = np.searchsorted(self.start, first_pos[candidates], "right")
            low = (keys[candidates] >> 32) * width - n_chars - phase
            # Check both edges, since even a narrow band can cross the boundary between two texts.
            for edge in (0, width - 1):
                row = np.maximum(
                    np.searchsorted(starts, first_pos[candidates] + low + edge, "right")
                    - 1,
                    0,
                )
                # Consecutive hits in a band cover mostly the same passages, so skip the overlap.
                same_band = (
                    np.flatnonzero((low[1:] == low[:-1]) & (row[1:] == row[:-1])) + 1
                )
                first_unseen = first_passage.copy()
                first_unseen[same_band] = np.maximum(
                    first_passage[same_band], stop_passage[same_band - 1]
                )
                range_idx, passage = expand_ranges(
                    first_unseen, np.maximum(stop_passage - first_unseen, 0)
                )
                bands.append(np.column_stack([row[range_idx], passage, low[range_idx]]))
        bands = np.concatenate(bands)
        bands = bands[np.lexsort(bands.T)]
        return bands[
            np.append(True, (bands[1:] != bands[:-1]).any(axis=1))[: len(bands)]
        ]

    def _align(
        self,
        chars: np.ndarray,
        text_start: np.ndarray,
        text_end: np.ndarray,
        passage: np.ndarray,
        low: np.ndarray,
    ) -> np.ndarray:
        """Compute the minimum banded edit distance from each passage to a substring of its text."""
        start = self.start[passage]
        lengths = self.end[passage] - self.start[passage]
        band_offsets = np.arange(2 * self.half_band)[:, None]
        unreachable_cost = 2 * self.matching.passage
        # `text_pos` tracks the current text offset of each cell's alignment.
        text_pos = start + low + band_offsets
        cost = np.where(
            (text_pos >= text_start) & (text_pos <= text_end), 0, unreachable_cost
        )
        edits = np.empty(len(passage), np.int64)
        for step in range(lengths.max()):
            passage_chars = self.chars.take(start + step, mode="clip")
            is_mismatch = chars.take(text_pos, mode="clip") != passage_chars
            deletion_cost = cost[1:] + 1
            cost, text_pos = cost + is_mismatch, text_pos + 1
            np.minimum(cost[:-1], deletion_cost, out=cost[:-1])
            cost = np.minimum.accumulate(cost - band_offsets) + band_offsets
            cost[text_pos > text_end] = unreachable_cost
            if (done := lengths == step + 1).any():
                edits[done] = cost.min(axis=0)[done]
        return edits


class _Trie:
    """Trie of selected items, each space-terminated, with one sorted edge array per level."""

    def __init__(
        self, chars: np.ndarray, starts: np.ndarray, ends: np.ndarray, items: np.ndarray
    ):
        self.levels = []
        positions = starts[items]
        nodes = np.zeros_like(items)
        while len(items):
            edges, nodes = np.unique(
                self._edges(nodes, chars[positions]), return_inverse=True
            )
            is_terminal = positions == ends[items]
            order = np.argsort(nodes[is_terminal])
            node_offsets = np.searchsorted(
                nodes[is_terminal][order], np.arange(len(edges) + 1)
            )
            self.levels.append((edges, node_offsets, items[is_terminal][order]))
            items = items[~is_terminal]
            positions = positions[~is_terminal] + 1
            nodes = nodes[~is_terminal]

    def search(self, chars: np.ndarray, starts: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the row, item and edit distance (always 0) of exact matches on word boundaries."""
        if not self.levels:
            return
        positions = (
            np.flatnonzero((chars[:-1] <= ord(" ")) & (chars[1:] > ord(" "))) + 1
        )
        nodes = np.zeros_like(positions)
        for edges, node_offsets, items in self.levels:
            query_edges = self._edges(nodes, chars[positions])
            nodes = np.searchsorted(edges, query_edges)
            has_edge = edges.take(nodes, mode="clip") == query_edges
            positions = positions[has_edge]
            nodes = nodes[has_edge]
            counts = np.diff(node_offsets)
            is_terminal = counts[nodes] > 0
            pairs = np.unique(
                (np.searchsorted(starts, positions[is_terminal], "right") - 1) << 32
                | nodes[is_terminal]
            )
            row = pairs >> 32
            terminal_nodes = pairs & 0xFFFFFFFF
            range_idx, entry_idx = expand_ranges(
                node_offsets[terminal_nodes], counts[terminal_nodes]
            )
            yield np.column_stack(
                [row[range_idx], items[entry_idx], np.zeros_like(entry_idx)]
            )
            in_text = chars[positions] != _TEXT_SEPARATOR
            positions = positions[in_text] + 1
            nodes = nodes[in_text]

    @staticmethod
    def _edges(nodes: np.ndarray, chars: np.ndarray) -> np.ndarray:
        """Pack each node and next character into one integer, treating separators as spaces."""
        return nodes << 32 | np.maximum(chars, ord(" "))


def _build_case_folding_table() -> np.ndarray:
    """Build a lookup table mapping alphanumeric code points to lowercase and others to a space."""
    code_points = np.arange(0x110000, dtype="<u4")
    table = np.where(np.strings.isalnum(code_points.view("<U1")), code_points, ord(" "))
    for code_point in np.flatnonzero(
        np.strings.istitle(code_points.view("<U1")) & (table == code_points)
    ):
        table[code_point] = ord(chr(code_point).lower()[0])
    return table


def _hash_qgrams(chars: np.ndarray, q: int) -> np.ndarray:
    chars_u64 = chars.astype(np.uint64)
    hashes = np.zeros(max(len(chars) - q + 1, 0), np.uint64)
    for offset in range(q):
        hashes += chars_u64[offset : offset + len(hashes)]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
    return hashes
