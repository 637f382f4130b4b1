"""Test quality rule counts, quantile sketch accuracy and adaptive per-group thresholds."""

import numpy as np
import pytest

from hearthstat.llm.quality_rules import (
    COUNT_COLUMNS,
    Signal,
    apply_quality_rules,
    build_quantile_sketch,
    estimate_quartiles,
)
from tests.llm.support import (
    corpus,
    make_edge_case_corpus,
    make_edge_case_rows,
    generate_text,
)
from tests.support import create_df, rows


def test_counts_and_base_rules(spark):
    distinct_words = [f"w{n}" for n in range(60)]
    texts = [
        "a b c d\n \na b c d\n \n<é 😀> #x\na b c d\r",
        "go go go go",
        " ".join(distinct_words[:49]),
        " ".join(distinct_words[:45] + distinct_words[:15]),
        " ".join(distinct_words[:44] + distinct_words[:15]),
    ]
    actual = rows(
        apply_quality_rules(corpus(spark, texts)),
        "doc_id",
        *COUNT_COLUMNS[:5],
        "base_failed",
    )
    assert actual[:2] == [(0, 14, 19, 3, 1, 12, True), (1, 4, 8, 0, 0, 4, True)]
    assert [(row[1], *row[5:]) for row in actual[2:]] == [
        (49, 0, True),
        (60, 30, False),
        (59, 30, True),
    ]


def test_merged_sketches_estimate_quartiles_within_one_percent(scattered):
    rng = np.random.default_rng(1)
    values_by_group = {
        (1, 1): rng.lognormal(0, 2, 900),
        (1, 2): rng.uniform(5, 6, 300),
        (2, 1): [7.0],
    }
    input_rows = [
        (*group, 1, float(x))
        for group, values in values_by_group.items()
        for x in values
    ]
    schema = "lang long, source long, n_words long, x double"
    signals = [Signal("x", "x", 0)]
    sketches = [
        build_quantile_sketch(
            create_df(scattered, schema, input_rows[start::2]), signals
        )
        for start in (0, 1)
    ]
    actual = estimate_quartiles(sketches[0].union(sketches[1])).collect()
    assert sorted(row.level for row in actual) == [0, 0, 0, 1, 1, 2]
    for row in actual:
        group_values = [
            x
            for lang, source, _, x in input_rows
            if row.lang in (lang, None) and row.source in (source, None)
        ]
        expected = np.quantile(group_values, [0.25, 0.75], method="inverted_cdf")
        assert row.n == len(group_values) and list(row.quartiles["x"]) == pytest.approx(
            expected, rel=0.0101
        )


def test_thresholds_adapt_to_language_and_source(scattered):
    def make_code_text(seed):
        return generate_text(seed, 80).replace(" ", "; #")

    def make_long_word_text(seed):
        return generate_text(seed, 80).replace(" ", "ungsamt ")

    documents = [(n, generate_text(n, 80), "en", "web") for n in range(300)]
    documents += [(n, make_code_text(n), "en", "code") for n in range(300, 360)]
    documents += [(n, make_long_word_text(n), "de", None) for n in range(360, 420)]
    documents += [
        (420, make_long_word_text(0), "de", "tiny"),
        (421, generate_text(0, 80), None, "tiny"),
    ]
    documents += [
        (500, make_code_text(0), "en", "web"),
        (501, make_long_word_text(0), "en", "tiny"),
    ]
    documents += [
        (502, generate_text(0, 80).upper(), "xx", "tiny"),
        (503, generate_text(0, 80), "de", None),
    ]
    rejected_docs = apply_quality_rules(corpus(scattered, documents)).filter("NOT kept")
    assert rows(rejected_docs, "doc_id", "failed_rules") == [
        (500, ["word_length", "symbols"]),
        (501, ["word_length"]),
        (502, ["capitals"]),
        (503, ["word_length"]),
    ]


def test_evaluates_every_edge_case_row(spark):
    actual = rows(apply_quality_rules(make_edge_case_corpus(spark)), "n_words", "kept")
    word_counts = sorted(len((row[1] or "").split()) for row in make_edge_case_rows())
    assert actual == [(n_words, n_words >= 50) for n_words in word_counts]


def test_empty_corpus_returns_no_rows(spark):
    assert rows(apply_quality_rules(corpus(spark, []))) == []
