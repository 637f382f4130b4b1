"""Quality rules with adaptive thresholds per language and source.

Typical word length and symbol ratio differ between German and Spanish, and between a forum and a
code host. Each signal is summarised per language and source in a quantile sketch, and a document
is rejected if it lies far outside the interquartile range (IQR) of its group. Unlike a percentile
cut-off, this rejects nothing from a group that has no outliers.

The sketch is DDSketch (Masson, Rim and Lee, 2019): a histogram with logarithmically spaced
buckets. Sketches merge by summing counts, so they need a single partial aggregation regardless of
group size, and do not depend on row order.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from itertools import islice
from string import ascii_uppercase
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from hearthstat.functions.expressions import (
    array_of,
    with_columns,
    explode_cases,
    literal,
    alias_columns,
)
from hearthstat.llm import documents
from hearthstat.llm.batches import as_bytes, chunked_udf
from hearthstat.runtime import prepare_lookup, materialize


class Signal(NamedTuple):
    """A SQL expression over `COUNT_COLUMNS`, with minimum tolerances beyond its quartiles."""

    name: str
    value: str
    slack_above: float
    slack_below: float = float("inf")


COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)
SIGNALS = (
    Signal("word_length", "word_chars / n_words", 1.5, 1.5),
    Signal("symbols", "n_symbols / n_words", 0.1),
    Signal("capitals", "n_capitals / word_chars", 0.15),
    Signal("duplicate_lines", "n_dup_lines / n_lines", 0.35),
    Signal("repeated_words", "n_repeat_words / n_words", 0.3),
)
_RELATIVE_ERROR = 0.01
_BUCKET_GROWTH_FACTOR = (1 + _RELATIVE_ERROR) / (1 - _RELATIVE_ERROR)
_MIN_SKETCH_VALUE = 1e-6
# Grouping levels that can supply a document's thresholds, most specific first.
_GROUPING_LEVELS = (("lang", "source"), ("lang",), ())


def apply_quality_rules(
    docs: DataFrame,
    signals: Sequence[Signal] = SIGNALS,
    iqr_multiplier: float = 3.0,
    min_group_size: int = 50,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Return `doc_id`, `COUNT_COLUMNS`, `base_failed`, `failed_rules` and `kept` per document.

    `base_failed` covers two fixed rules: fewer than `min_words` words, or over `max_repeat_percent`
    of the words in repeated trigrams. A signal fails if it is beyond a quartile by more than both
    its slack and `iqr_multiplier` times the IQR. A language and source with fewer than
    `min_group_size` documents falls back to the language-level sketch, then the corpus-level one.

    Null and empty texts have all-zero counts, fail the base rules, and are excluded from the
    sketches. A null language or source forms its own group. Duplicate rows are counted separately.
    """
    counts_udf = chunked_udf(
        lambda texts: [_compute_text_counts(text) for text in as_bytes(texts)],
        f"struct<{', '.join(f'{name}: long' for name in COUNT_COLUMNS)}>",
    )
    group_keys = {
        name: f"xxhash64(isnull({name}), string({name}))"
        for name in _GROUPING_LEVELS[0]
    }
    with_counts = docs.select(
        documents.doc_id(),
        *alias_columns(**group_keys, counts=counts_udf(documents.text())),
    )
    doc_counts = materialize(with_counts.select("doc_id", *group_keys, "counts.*"))
    quartiles = materialize(
        estimate_quartiles(build_quantile_sketch(doc_counts, signals))
    )

    # Resolve the fallback on the distinct groups so that the documents are joined only once.
    lookup = quartiles.filter("level = 0").select(*group_keys, lit(0).alias("all"))
    for level, keys in enumerate(_GROUPING_LEVELS):
        eligible = quartiles.filter(
            f"level = {level} AND n >= {min_group_size if keys else 0}"
        )
        level_quartiles = eligible.select(
            *keys, *alias_columns(all="0", **{f"level_{level}": "quartiles"})
        )
        lookup = lookup.join(prepare_lookup(level_quartiles), [*keys, "all"], "left")
    most_specific = coalesce(
        *(f"level_{level}" for level in range(len(_GROUPING_LEVELS)))
    ).alias("quartiles")
    with_quartiles = doc_counts.join(
        prepare_lookup(lookup.select(*group_keys, most_specific)),
        list(group_keys),
        "left",
    )

    is_repetitive = f"100 * n_repeat_words > {max_repeat_percent} * n_words"
    rule_columns = alias_columns(
        base_failed=f"n_words < {min_words} OR {is_repetitive}",
        failed_rules=f"array_compact({array_of(_failed_rule_expr(signal, iqr_multiplier) for signal in signals)})",
    )
    result = with_quartiles.select("doc_id", *COUNT_COLUMNS, *rule_columns)
    return with_columns(result, kept="NOT base_failed AND size(failed_rules) = 0")


def build_quantile_sketch(
    doc_counts: DataFrame, signals: Sequence[Signal]
) -> DataFrame:
    """Return the `count` per `lang`, `source`, `signal` and `bucket`. Sketches merge by union."""
    values = explode_cases(
        ["signal", "value"],
        {signal.name: f"double({signal.value})" for signal in signals},
    )
    bucket = alias_columns(
        bucket=f"ceil(log({_BUCKET_GROWTH_FACTOR}D, greatest(value, {_MIN_SKETCH_VALUE}D)))"
    )
    keys = _GROUPING_LEVELS[0]
    return (
        doc_counts.filter("n_words > 0")
        .select(*keys, values)
        .groupBy(*keys, "signal", *bucket)
        .count()
    )


def estimate_quartiles(sketches: DataFrame) -> DataFrame:
    """Return each signal's `quartiles` (within 1%) and the size `n` for each group and `level`.

    Level 0 is per language and source, level 1 is per language, and level 2 is the whole corpus.
    """
    group_keys = ["level", *_GROUPING_LEVELS[0]]
    bucket_keys = ["signal", "bucket"]
    merged = sketches.groupingSets(
        [[*keys, *bucket_keys] for keys in _GROUPING_LEVELS],
        *_GROUPING_LEVELS[0],
        *bucket_keys,
    ).agg(*alias_columns(level="bit_count(grouping_id())", own="sum(`count`)"))
    signal_window = Window.partitionBy(*group_keys, "signal")
    cumulative = with_columns(
        merged,
        n=F.sum("own").over(signal_window),
        up_to=F.sum("own").over(signal_window.orderBy("bucket")),
        value=f"2 * pow({_BUCKET_GROWTH_FACTOR}D, bucket) / {_BUCKET_GROWTH_FACTOR + 1}D",
    )
    lower, upper = (
        f"min(if(up_to >= {quantile} * n, value, NULL))" for quantile in (0.25, 0.75)
    )
    quartiles = cumulative.groupBy(*group_keys, "signal", "n").agg(
        *alias_columns(lower=lower, upper=upper)
    )
    by_signal = "map_from_entries(collect_list(struct(signal, struct(lower, upper))))"
    return quartiles.groupBy(*group_keys, "n").agg(*alias_columns(quartiles=by_signal))


def _failed_rule_expr(signal: Signal, iqr_multiplier: float) -> str:
    """Build a SQL expression that yields the signal's name if a document fails it, else null."""
    lower, upper = (
        f"quartiles[{literal(signal.name)}].{bound}" for bound in ("lower", "upper")
    )
    margin = f"{literal(float(iqr_multiplier))} * ({upper} - {lower})"
    above = (
        f"{signal.value} > {upper} + greatest({margin}, double('{signal.slack_above}'))"
    )
    below = (
        f"{signal.value} < {lower} - greatest({margin}, double('{signal.slack_below}'))"
    )
    return (
        f"if(n_words = 0, NULL, if({above} OR {below}, {literal(signal.name)}, NULL))"
    )


def _compute_text_counts(text: bytes) -> tuple[int, ...]:
    """Compute `COUNT_COLUMNS` for one text. Blank lines are ignored; characters are code points."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(b"".join(words).decode(errors="replace")),
        len(text) - len(text.translate(None, b"#*$%&|<>")),
        len(lines) - len(set(lines)),
        _count_words_in_repeated_trigrams(words),
        len(lines),
        len(text) - len(text.translate(None, ascii_uppercase.encode())),
    )


def _count_words_in_repeated_trigrams(words: list[bytes]) -> int:
    trigrams = list(zip(words, islice(words, 1, None), islice(words, 2, None)))
    trigram_counts = Counter(trigrams)
    if len(trigram_counts) == len(trigrams):
        return 0
    is_repeated = (
        np.fromiter(map(trigram_counts.get, trigrams), np.int64, len(trigrams)) > 1
    )
    return int(np.convolve(is_repeated, np.ones(3, bool)).sum())
