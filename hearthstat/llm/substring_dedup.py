"""Exact deduplication of long substrings with a distributed suffix array.

A suffix array with one row per byte would be dozens of times the corpus size, so this one is built
in four lossless steps. A *window* is a substring of the target length. Its *anchor* (minimizer) is
the position in its leading part with the smallest k-gram hash, so equal windows have their anchors
at the same offset.

1. Prefilter: a window can only repeat if the half window after its anchor does. The rest of the
   corpus is skipped, and identical passages are deduplicated and counted. A long periodic run,
   which has one anchor per period, is collapsed to enough periods to contain its windows twice.
2. Sort: each anchor becomes a symbol made of the bytes that determine the next anchor's position,
   so symbol sequences sort exactly like the underlying bytes. The difference cover algorithm sorts
   their suffixes.
3. Merge: the remaining suffixes are ordered by the bytes up to their anchor, then by its rank.
4. Compare: a window repeats if the longest common prefix (LCP) of its suffix and an adjacent
   suffix in this order is at least the window length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    col,
    collect_list,
    count,
    flatten,
    inline,
    least,
    lit,
    octet_length,
    posexplode,
    sort_array,
    struct,
    transform,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from hearthstat.functions.expressions import with_columns
from hearthstat.llm import documents
from hearthstat.llm.arrays import (
    complement_spans,
    let,
    span,
    spans_or_empty,
    total,
    merge_spans,
)
from hearthstat.llm.batches import (
    as_bytes,
    chunked_udf,
    expand_ranges,
    map_chunks,
    find_run_starts,
)
from hearthstat.llm.difference_cover import rank_suffixes
from hearthstat.llm.documents import DOC_KEYS
from hearthstat.runtime import materialize, materialize_result

# Windows per passage. Longer texts are split into overlapping passages to bound the row size.
_PASSAGE_WINDOWS = 16_384
# Size, in cells, of the byte matrix used to compare one block of sorted anchors.
_BLOCK_CELLS = 1_000_000


@dataclass(frozen=True)
class WindowConfig:
    """Anchor selection parameters for windows of a given length.

    Unless `sparse` is set, an anchor's symbol fits inside every window that selects the anchor.
    Only the prefilter needs that guarantee, so the sort can use a third fewer anchors.
    """

    length: int
    sparse: bool = False

    @property
    def hashed(self) -> int:
        """The length in bytes of each hashed k-gram."""
        return min(8, self.length // 2)

    @property
    def choices(self) -> int:
        """The number of candidate anchor positions in a window."""
        n_positions = self.length + 1 - self.hashed
        return 3 * n_positions // 4 if self.sparse else n_positions // 2

    @property
    def symbol(self) -> int:
        """The symbol length: how many bytes from an anchor determine the next anchor's position."""
        return self.choices + self.hashed

    def anchors(self, data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return `(anchors, first, stop)` for a passage that is at least one window long.

        Each anchor's windows start in `[first, stop)`. Trailing anchors have no complete window.
        """
        n_positions = len(data) - self.hashed + 1
        kgrams = np.ndarray(n_positions, "<u8", data + bytes(8), strides=(1,))
        # Shifting the multiplier excludes the bytes beyond the k-gram from the hash.
        hashes = kgrams * np.uint64(
            (0x9E3779B97F4A7C15 << 8 * (8 - self.hashed)) % 2**64
        )
        dtype, position_bits = (
            (np.uint32, 16) if n_positions <= 2**16 else (np.uint64, 48)
        )
        minima = (hashes >> 48).astype(dtype) << position_bits | np.arange(
            n_positions, dtype=dtype
        )
        width = 1
        while width < self.choices:
            step = min(width, self.choices - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        first = find_run_starts(minima)
        stop = np.minimum(
            np.append(first[1:], len(minima)), len(data) - self.length + 1
        )
        return (minima[first] % 2**position_bits).astype(np.int64), first, stop


def dedup_substrings(docs: DataFrame, min_length: int = 400) -> DataFrame:
    """Return each document's `doc_id`, `n_bytes`, removed byte `spans` and `kept` bytes.

    A byte of the UTF-8 text is removed if it lies in a substring of `min_length` bytes that also
    occurs at another position, in any document. All occurrences are removed, including overlapping
    ones, and matches never span documents. `kept` is binary because a span may split a character.

    Null and empty texts have no kept or removed bytes. A duplicate row is a second occurrence.
    """
    if min_length < 2:
        raise ValueError("min_length must be at least 2")
    repeated_spans = materialize_result(
        _find_repeated_spans, docs, WindowConfig(min_length)
    )
    with_spans = documents.join_doc_results(
        docs.select(documents.doc_id(), documents.text()), repeated_spans
    )

    def remove_spans(data: Column) -> Column:
        gaps = complement_spans(col("spans"), F.length(data))
        parts = transform(
            gaps, lambda gap: data.substr(gap.start + 1, gap.end - gap.start)
        )
        return array_join(parts.cast("array<string>"), "").cast("binary")

    return with_spans.withColumn("spans", spans_or_empty("spans")).select(
        "row.doc_id",
        octet_length("row.text").cast("long").alias("n_bytes"),
        "spans",
        let(col("row.text").cast("binary"), remove_spans).alias("kept"),
    )


def _find_repeated_spans(docs: DataFrame, windows: WindowConfig) -> DataFrame:
    candidates = materialize_result(
        _find_candidate_passages,
        docs.select(documents.doc_id(), documents.text()),
        windows,
    )
    windows = replace(windows, sparse=True)
    distinct_passages = candidates.groupBy("digest", "data").agg(
        count("*").alias("copies")
    )
    parse_udf = chunked_udf(
        partial(_parse_passages, windows=windows),
        "struct<data: binary, folds: array<struct<place: int, size: int>>, "
        "anchors: array<int>, firsts: array<int>, stops: array<int>, depth: int>",
    )
    parsed = with_columns(
        distinct_passages,
        parse=parse_udf("data"),
        sequence="monotonically_increasing_id()",
    )
    passages = materialize(parsed.select("sequence", "digest", "copies", "parse.*"))
    ranks = materialize_result(_rank_anchors, passages, windows)
    spans = materialize_result(_compare_neighbours, passages, ranks, windows)
    doc_spans = candidates.join(spans, "digest").select(
        *DOC_KEYS, "offset", inline("spans")
    )
    shifted = with_columns(doc_spans, start="offset + start", end="offset + end")
    return shifted.groupBy(*DOC_KEYS).agg(merge_spans("start", "end").alias("spans"))


def _find_candidate_passages(docs: DataFrame, windows: WindowConfig) -> DataFrame:
    """Return passages covering all windows that may repeat: key, `offset`, `data` and `digest`."""
    anchor_hashes = map_chunks(
        docs.select(*documents.key(), "text"),
        partial(_mark_anchors, windows=windows),
        "doc long, version long, mark long, anchors int, start int, end int",
    )
    anchor_hashes = materialize(anchor_hashes)
    counts = anchor_hashes.groupBy("mark").agg(F.sum("anchors").alias("anchors"))
    repeated_hashes = materialize(counts.filter("anchors > 1").select("mark"))
    candidates = anchor_hashes.join(repeated_hashes, "mark", "left_semi")
    regions = candidates.groupBy(*DOC_KEYS).agg(
        merge_spans("start", "end").alias("regions")
    )

    def split_region(data: Column, region: Column) -> Column:
        def extract_passage(offset: Column) -> Column:
            size = least(
                region.end - offset, lit(_PASSAGE_WINDOWS + windows.length - 1)
            )
            return struct(
                offset.alias("offset"), data.substr(offset + 1, size).alias("data")
            )

        offsets = F.sequence(
            region.start, region.end - windows.length, lit(_PASSAGE_WINDOWS)
        )
        return transform(offsets, extract_passage)

    passage_array = let(
        col("row.text").cast("binary"),
        lambda data: flatten(
            transform("regions", lambda region: split_region(data, region))
        ),
    )
    passages = documents.join_doc_results(docs, regions, "inner").select(
        *DOC_KEYS, inline(passage_array)
    )
    return with_columns(passages, digest="unhex(sha2(data, 256))")


def _mark_anchors(chunk: pa.RecordBatch, windows: WindowConfig) -> list:
    """Return the document key, hash, anchor count and byte span for each run of equal symbols."""
    rows, hashes, starts, ends = [], [], [], []
    symbol_size = windows.symbol
    for row, text in enumerate(as_bytes(chunk["text"])):
        for offset in range(0, len(text) - windows.length + 1, _PASSAGE_WINDOWS):
            data = text[offset : offset + _PASSAGE_WINDOWS + windows.length - 1]
            anchors, first, stop = windows.anchors(data)
            has_window = first < stop
            hashes += [
                xxh3_64_intdigest(data[pos : pos + symbol_size])
                for pos in anchors[has_window].tolist()
            ]
            starts += (first[has_window] + offset).tolist()
            ends += (stop[has_window] + (offset + windows.length - 1)).tolist()
        rows += [row] * (len(hashes) - len(rows))
    rows, starts, ends = (np.array(values, np.int32) for values in (rows, starts, ends))
    hashes = np.array(hashes, np.uint64).view(np.int64)
    run_starts = np.union1d(find_run_starts(rows), find_run_starts(hashes))
    run_lengths = np.diff(run_starts, append=len(hashes))
    keys = chunk.select(["doc", "version"]).take(rows[run_starts])
    return [
        *keys.columns,
        hashes[run_starts],
        run_lengths,
        starts[run_starts],
        ends[run_starts + run_lengths - 1],
    ]


def _parse_passages(passages: pa.Array, windows: WindowConfig) -> list[tuple]:
    """Return each passage's collapsed bytes, deletions, anchors and maximum symbols per window."""
    parsed = []
    for data in as_bytes(passages):
        anchors, first, stop = windows.anchors(data)
        data, deletions = _collapse_periodic_runs(data, anchors, windows.length)
        if deletions:
            anchors, first, stop = windows.anchors(data)
        last_needed = np.searchsorted(
            anchors, anchors + windows.length - windows.symbol
        )
        depth = int((last_needed - np.arange(len(anchors))).max()) + 1
        parsed.append(
            (data, deletions, anchors.tolist(), first.tolist(), stop.tolist(), depth)
        )
    return parsed


def _collapse_periodic_runs(
    data: bytes, anchors: np.ndarray, length: int
) -> tuple[bytes, list[tuple[int, int]]]:
    """Shorten periodic runs by whole periods, and return the result and the deletions.

    Each deletion is an offset in the result and the number of bytes removed there. Runs are
    detected by their evenly spaced anchors. Each retains at least one window plus two periods, so
    the passage has the same set of windows, and those within the run still repeat.
    """
    gaps = np.diff(anchors)
    byte_values = np.frombuffer(data, np.uint8)
    evenly_spaced = np.flatnonzero(gaps[:-1] == gaps[1:])
    collapsed = b""
    deletions = []
    cursor = 0
    run_end = 0
    for start, period in zip(
        anchors[evenly_spaced].tolist(), gaps[evenly_spaced].tolist(), strict=True
    ):
        next_start = start + period
        keep_length = length + 2 * period
        if (
            start >= run_end
            and data[next_start : next_start + keep_length]
            == data[start : start + keep_length]
        ):
            mismatches = np.append(
                byte_values[next_start:] != byte_values[start:-period], True
            )
            run_end = next_start + int(mismatches.argmax())
            n_removed = (run_end - start - keep_length) // period * period
            collapsed += data[cursor:next_start]
            deletions.append((len(collapsed), n_removed))
            cursor = next_start + n_removed
    return collapsed + data[cursor:], deletions


def _original_offset(offset: Column) -> Column:
    """Map an offset in a collapsed passage back to the original, using the deletions in `folds`."""
    return offset + total(
        F.filter("folds", lambda deletion: deletion["place"] < offset)["size"]
    )


def _rank_anchors(passages: DataFrame, windows: WindowConfig) -> DataFrame:
    """Return the `ranks` of the suffixes that start at the anchors of each `sequence`."""
    symbol_size = lit(windows.symbol)
    symbol_array = let(
        col("data"),
        lambda data: transform(
            "anchors", lambda pos: data.substr(pos + 1, symbol_size)
        ),
    )
    symbols = passages.select(
        "sequence", posexplode(symbol_array).alias("position", "symbol")
    )
    depth = passages.agg(F.max("depth")).first()[0] or 1
    ranks = rank_suffixes(symbols, depth)
    by_position = sort_array(collect_list(struct("position", "rank")))
    return ranks.groupBy("sequence").agg(by_position["rank"].alias("ranks"))


def _compare_neighbours(
    passages: DataFrame, ranks: DataFrame, windows: WindowConfig
) -> DataFrame:
    """Return the `digest` and repeated-window `spans` of each passage with a repeated window."""

    def attach_window_bytes(data: Column) -> Column:
        def add_data_field(entry: Column) -> Column:
            size = entry.anchors - entry.firsts + windows.length
            return entry.withField("data", data.substr(entry.firsts + 1, size))

        anchors = arrays_zip("ranks", "anchors", "firsts", "stops")
        return transform(
            F.filter(anchors, lambda entry: entry.firsts < entry.stops), add_data_field
        )

    anchor_columns = inline(let(col("data"), attach_window_bytes)).alias(
        "rank", "anchor", "first", "stop", "data"
    )
    anchor_rows = passages.join(ranks, "sequence").select(
        "sequence", "copies", anchor_columns
    )
    partition_keys = ["rank", "sequence", "anchor"]
    sorted_anchors = anchor_rows.repartitionByRange(
        *partition_keys
    ).sortWithinPartitions("rank")

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_rows = _BLOCK_CELLS // windows.length + 1
        for batch in batches:
            for start in range(0, len(batch), block_rows):
                yield from _compare_block(batch[start : start + block_rows], windows)

    schema = "sequence long, start long, end long, window binary"
    block_results = materialize(sorted_anchors.mapInArrow(compare_batches, schema))
    boundary_windows = block_results.filter("window IS NOT NULL")
    repeated_hashes = materialize(
        boundary_windows.groupBy("window").count().filter("`count` > 1")
    )
    cross_block_matches = boundary_windows.join(repeated_hashes, "window", "left_semi")
    repeated = block_results.filter("window IS NULL").unionByName(cross_block_matches)
    spans = repeated.groupBy("sequence").agg(merge_spans("start", "end").alias("spans"))
    original_spans = transform(
        "spans", lambda s: span(_original_offset(s.start), _original_offset(s.end))
    )
    return spans.join(passages, "sequence").select(
        "digest", original_spans.alias("spans")
    )


def _compare_block(
    block: pa.RecordBatch, windows: WindowConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the spans of repeated windows in a block of sorted anchors, then its boundary windows.

    A window that may have duplicates in another block is emitted once with a 128-bit hash. This
    avoids skew: a passage shared by a third of the corpus is compared in many blocks, not one task.
    """
    sequence, copies, anchor, first, stop = (
        block[name].to_numpy().astype(np.int64)
        for name in ("sequence", "copies", "anchor", "first", "stop")
    )
    length = windows.length
    left_width = windows.choices
    width = windows.choices + windows.length
    padded = b"".join(
        (bytes(left_width - left_length) + data).ljust(width, b"\0")
        for data, left_length in zip(
            as_bytes(block["data"]), (anchor - first).tolist(), strict=True
        )
    )
    matrix = np.frombuffer(padded, np.uint8).reshape(-1, width)
    reversed_left = np.ascontiguousarray(matrix[:, left_width - 1 :: -1])
    left_order = np.argsort(reversed_left.view(f"S{left_width}").ravel())

    # A window has `offset` bytes to the left of its anchor and the rest of its length to the right.
    row, offset = expand_ranges(anchor - stop + 1, stop - first)
    all_offsets = np.arange(left_width)[:, None]
    right_groups = np.cumsum(
        _lcp_with_previous(matrix[:, left_width:]) < length - all_offsets, axis=1
    )
    left_groups = np.cumsum(
        _lcp_with_previous(reversed_left[left_order]) < all_offsets, axis=1
    )
    right_id = right_groups[offset, row]
    left_id = left_groups[offset, np.argsort(left_order)[row]]
    keys = (offset * (len(block) + 1) + left_id) * (len(block) + 1) + right_id
    key_order = np.argsort(keys)
    key_starts = find_run_starts(keys[key_order])
    occurrences = np.add.reduceat(copies[row[key_order]], key_starts)
    is_repeated = np.empty(len(keys), bool)
    is_repeated[key_order] = np.repeat(
        occurrences > 1, np.diff(key_starts, append=len(keys))
    )

    window_start = anchor[row] - offset
    names = ["sequence", "start", "end", "window"]
    if is_repeated.any():
        row_starts = find_run_starts(row[is_repeated])
        min_start, max_start = (
            ufunc.reduceat(window_start[is_repeated], row_starts)
            for ufunc in (np.minimum, np.maximum)
        )
        null_hashes = pa.nulls(len(row_starts), pa.binary())
        columns = [
            sequence[row[is_repeated][row_starts]],
            min_start,
            max_start + length,
            null_hashes,
        ]
        yield pa.record_batch(columns, names=names)
    distinct = key_order[key_starts]
    boundary = distinct[
        (right_id[distinct] == 1)
        | (right_id[distinct] == right_groups[offset[distinct], -1])
    ]
    boundary.sort()
    positions = (row[boundary] * width + left_width - offset[boundary]).tolist()
    hashes = pa.array(
        [xxh3_128_digest(padded[pos : pos + length]) for pos in positions], pa.binary()
    )
    columns = [
        sequence[row[boundary]],
        window_start[boundary],
        window_start[boundary] + length,
        hashes,
    ]
    yield pa.record_batch(columns, names=names)


def _lcp_with_previous(rows: np.ndarray) -> np.ndarray:
    """Return the length of each row's common prefix with the previous row (0 for the first)."""
    mismatches = np.ones((len(rows), rows.shape[1] + 1), bool)
    np.not_equal(rows[1:], rows[:-1], out=mismatches[1:, :-1])
    return mismatches.argmax(axis=1)
