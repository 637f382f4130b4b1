"""Deduplicate repeated runs of lines using a suffix array over line ids.

Suffixes that start with the same run of lines form one interval of the suffix array, which ends
where the longest common prefix (LCP) of adjacent suffixes is shorter than the run. The earliest
occurrence in each interval is kept and the rest are duplicates. Only DataFrame operations are used.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    expr,
    flatten,
    greatest,
    lead,
    length,
    monotonically_increasing_id,
    posexplode,
    size,
    split,
    struct,
    transform,
    when,
)

from hearthstat.functions.expressions import with_columns, alias_columns
from hearthstat.llm import documents
from hearthstat.llm.arrays import complement_spans, let, spans_or_empty, merge_spans
from hearthstat.llm.documents import DOC_KEYS
from hearthstat.llm.ordering import with_running_total
from hearthstat.llm.prefix_doubling import suffix_array
from hearthstat.runtime import materialize, materialize_result

_SEGMENT_KEYS = [*DOC_KEYS, "stretch"]
_ALPHANUMERIC_PATTERN = r"[\p{L}\p{N}]"


def find_duplicate_line_runs(
    docs: DataFrame, min_lines: int = 1, min_chars: int = 32
) -> DataFrame:
    """Return the key and duplicate line spans (`runs`) of each document that has duplicates.

    Lines are split on "\\n", numbered from 0 and compared exactly. A line is a duplicate if it is
    in a run of at least `min_lines` lines that also starts earlier, either in a document with a
    smaller id or in the same document. Runs never cross documents. A run containing a letter or
    digit has no minimum character count. Any other run needs `min_chars` characters, including one
    per line ending, so a blank line or "}" is only removed as part of a longer duplicate.

    Rows with the same id and text are treated as one document. Different texts with the same id
    are ordered by hash, and documents with a null id sort last.
    """
    if min_lines < 1 or min_chars < 1:
        raise ValueError("min_lines and min_chars must be positive")
    return materialize_result(_find_duplicate_spans, docs, min_lines, min_chars)


def dedup_lines(docs: DataFrame, min_lines: int = 1, min_chars: int = 32) -> DataFrame:
    """Return each document's `doc_id`, deduplicated `text`, original `n_lines` and removed `runs`.

    See `find_duplicate_line_runs` for the matching rules. A text with every line removed becomes
    empty, and a null text stays null. Duplicate input rows get identical results.
    """
    with_runs = _with_duplicate_runs(docs, min_lines, min_chars)
    return with_runs.select(
        col("row.doc_id").cast("long").alias("doc_id"),
        _deduplicated_text().alias("text"),
        *alias_columns(n_lines=r"bigint(size(split(coalesce(row.text, ''), '\n')))"),
        "runs",
    )


def drop_duplicate_lines(
    docs: DataFrame, min_lines: int = 1, min_chars: int = 32
) -> DataFrame:
    """Return `docs` with `text` deduplicated as in `dedup_lines`, updating `n_chars` if present."""
    with_runs = _with_duplicate_runs(docs, min_lines, min_chars)
    rows = with_runs.select(
        col("row").withField("text", _deduplicated_text()).alias("row")
    )
    deduped = rows.select("row.*")
    return (
        with_columns(deduped, n_chars="bigint(length(text))")
        if "n_chars" in docs.columns
        else deduped
    )


def _with_duplicate_runs(docs: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    joined = documents.join_doc_results(
        docs, find_duplicate_line_runs(docs, min_lines, min_chars)
    )
    return joined.withColumn("runs", spans_or_empty("runs"))


def _deduplicated_text() -> Column:
    def remove_runs(lines: Column) -> Column:
        retained_spans = complement_spans(col("runs"), size(lines))
        parts = transform(
            retained_spans,
            lambda span: F.slice(lines, span.start + 1, span.end - span.start),
        )
        return array_join(flatten(parts), "\n")

    text = col("row.text").cast("string")
    return when(size("runs") > 0, let(split(text, "\n"), remove_runs)).otherwise(text)


def _find_duplicate_spans(docs: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    lines = materialize_result(_find_repeated_lines, docs, min_lines, min_chars)
    suffixes = materialize_result(suffix_array, lines, _SEGMENT_KEYS)
    # Limit skew: sqrt(n) bounds both the rows per block and the blocks for the most frequent line.
    block_rows = math.isqrt(suffixes.count()) + 1
    prefixes = with_columns(
        suffixes.filter("shortest IS NOT NULL"),
        depth="explode(sequence(shortest, longest))",
        block=f"place div {block_rows}",
    )
    is_interval_start = expr("int(shared < depth)")
    occurrences = with_running_total(
        prefixes, is_interval_start, ["symbol", "depth"], "block", ["place"], "number"
    )
    interval_keys = ["symbol", "depth", "number"]
    location = struct(*DOC_KEYS, "position")
    occurrences = materialize(occurrences.select(*interval_keys, *DOC_KEYS, "position"))
    originals = materialize(
        occurrences.groupBy(*interval_keys).agg(F.min(location).alias("original"))
    )
    duplicates = occurrences.join(originals, interval_keys).filter(
        location != col("original")
    )
    spans = with_columns(duplicates, end="position + depth")
    return spans.groupBy(*DOC_KEYS).agg(merge_spans("position", "end").alias("runs"))


def _find_repeated_lines(docs: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    """Return the lines that occur more than once, with the line id in `symbol`.

    Unique lines cannot be part of a duplicate run, so they are dropped, splitting each document
    into contiguous segments (`stretch`).
    """
    exploded_lines = posexplode(split("text", "\n")).alias("position", "line")
    lines = docs.select(*documents.key(), documents.text()).select(
        *DOC_KEYS, exploded_lines
    )
    line_length = length("line") + 1
    # Count a short line with a letter or digit as `min_chars`, so any run containing it is long enough.
    needs_padding = (line_length < min_chars) & col("line").rlike(_ALPHANUMERIC_PATTERN)
    chars = when(needs_padding, min_chars).otherwise(line_length).alias("chars")
    lines = materialize(
        lines.select(
            *DOC_KEYS, "position", *alias_columns(digest="unhex(md5(line))"), chars
        )
    )
    repeated_digests = lines.groupBy("digest").count().filter("`count` > 1")
    line_ids = materialize(
        repeated_digests.select("digest", monotonically_increasing_id().alias("symbol"))
    )
    repeated_lines = (
        lines.join(line_ids, "digest").drop("digest").repartition(*DOC_KEYS).distinct()
    )
    row_number = F.row_number().over(Window.partitionBy(*DOC_KEYS).orderBy("position"))
    return _with_run_length_bounds(
        with_columns(repeated_lines, stretch=col("position") - row_number),
        min_lines,
        min_chars,
    )


def _with_run_length_bounds(
    lines: DataFrame, min_lines: int, min_chars: int
) -> DataFrame:
    """Add the range of run lengths, `shortest` to `longest`, to look up starting at each line.

    `shortest` is the minimum length that meets both thresholds, or null if none does. A longer run
    is only needed if it would be too short without its first line, since the next line's runs cover
    the rest. This averages two lookups per line, regardless of how long the duplicates are.
    """
    segment_window = Window.partitionBy(*_SEGMENT_KEYS)
    position_window = segment_window.orderBy("position")
    lines = with_columns(
        lines, offset=F.sum("chars").over(position_window) - col("chars")
    )
    lines = with_columns(
        lines,
        needed=count("*").over(
            segment_window.orderBy("offset").rangeBetween(0, min_chars - 1)
        ),
        chars_left=F.sum("chars").over(segment_window) - col("offset"),
        lines_left=F.max("position").over(segment_window) - col("position") + 1,
    )
    can_start_run = f"chars_left >= {min_chars} AND lines_left >= {min_lines}"
    lines = with_columns(
        lines, shortest=f"if({can_start_run}, int(greatest(needed, {min_lines})), NULL)"
    )
    next_shortest = coalesce(lead("shortest").over(position_window), "lines_left")
    longest = greatest("shortest", next_shortest).alias("longest")
    return lines.select(*_SEGMENT_KEYS, "position", "symbol", "shortest", longest)
