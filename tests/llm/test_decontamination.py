"""Test benchmark leak detection against a brute-force edit distance reference."""

import random
import re

import numpy as np
import pytest

from hearthstat.llm import decontamination
from hearthstat.llm.decontamination import MatchConfig, drop_leaks, find_leaks
from hearthstat.runtime import materialize
from tests.llm.support import (
    corpus,
    sort_rows,
    make_edge_case_corpus,
    make_edge_case_rows,
    generate_text,
)
from tests.support import create_df, rows

BENCHMARK_SCHEMA = "item_id long, text string"


def min_substring_edit_distance(passage, text):
    positions = np.arange(len(text) + 1)
    chars = np.array(list(text), "U1")
    costs = np.zeros(len(text) + 1, int)
    for char in passage:
        costs = np.append(
            costs[0] + 1, np.minimum(costs[1:] + 1, costs[:-1] + (chars != char))
        )
        costs = np.minimum.accumulate(costs - positions) + positions
    return int(costs.min())


def brute_force(text, items, config):
    def normalize(raw_text):
        return " ".join(re.findall(r"[^\W_]+", raw_text.lower()))

    edits_by_item = {}
    for item_id, item in enumerate(map(normalize, items)):
        if 0 < len(item) < config.min_item and f" {item} " in f" {normalize(text)} ":
            edits_by_item[item_id] = 0
        last_start = max(len(item) - config.passage, 0)
        starts = [*range(0, last_start, config.stride), last_start] * (
            len(item) >= config.min_item
        )
        for passage in (item[start : start + config.passage] for start in starts):
            edits = min_substring_edit_distance(passage, normalize(text))
            if edits <= config.error_rate * len(passage):
                edits_by_item[item_id] = min(edits, edits_by_item.get(item_id, edits))
    return (
        bool(edits_by_item),
        sorted(edits_by_item),
        min(edits_by_item.values(), default=None),
    )


@pytest.mark.parametrize(
    ("max_index_chars", "stride"), [(10_000, 7), (100, 7), (10_000, 1)]
)
def test_find_leaks_matches_brute_force(
    scattered, monkeypatch, max_index_chars, stride
):
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", 500)
    rng = random.Random(max_index_chars)
    config = MatchConfig(passage=24, stride=stride, error_rate=0.15, q=4, min_item=12)

    def generate_noise(size):
        return "".join(rng.choices("abcdÉé ,", k=size))

    def apply_random_edits(text):
        for _ in range(rng.randint(0, 9)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + generate_noise(rng.randint(0, 1))
                + text[pos + rng.randint(0, 1) :]
            )
        return text

    items = [generate_noise(size) for size in (8, 15, 20, 26, 30, 50)] + ["ab" * 15]
    texts = [
        generate_noise(rng.choice([0, 30]))
        + apply_random_edits(rng.choice(items)[1:])
        + generate_noise(rng.choice([0, 30]))
        for _ in range(300)
    ]
    texts += [items[4][:15], items[4][15:], "ab" * 400]
    benchmark = create_df(scattered, BENCHMARK_SCHEMA, list(enumerate(items)))
    actual = rows(
        find_leaks(corpus(scattered, texts), benchmark, config, max_index_chars)
    )
    assert [row[1:] for row in actual] == [
        brute_force(text, items, config) for text in texts
    ]
    assert {row[3] for row in actual} == {None, 0, 1, 2, 3}


def test_drops_leaks_and_keeps_clean_edge_case_rows(spark):
    item = generate_text("item", 40)
    other_item = generate_text("other", 40)
    leaks = [
        (20, f"{generate_text(1, 30_000)} {item}"),
        (21, item.upper().replace(" ", " \n")),
        (22, item[50:140]),
        (
            None,
            " ".join(
                word + "s" * (i % 4 == 0) for i, word in enumerate(other_item.split())
            ),
        ),
    ]
    docs = make_edge_case_corpus(spark, make_edge_case_rows() + leaks + leaks[1:2])
    items = [(1, item), (1, item), (None, other_item), (2, None), (3, ""), (4, "solo")]
    clean_docs = drop_leaks(docs, create_df(spark, BENCHMARK_SCHEMA, items))
    assert clean_docs.dtypes == docs.dtypes
    expected = [row[:2] for row in make_edge_case_rows() if row[1] != "😀 solo"]
    assert rows(clean_docs, "doc_id", "text") == sort_rows(expected)


@pytest.mark.parametrize("max_index_chars", [10_000, 40])
def test_short_items_match_on_word_boundaries(scattered, max_index_chars):
    # The questions and their variants are synthetic.
    items = ["Who wrote Émile?", "who wrote", "WHO WROTE", "7", "?!", "x" * 31]
    cases = [
        ("Quiz: WHO wrote\n émile, and when?", [0, 1, 2]),
        ("who wrote émile", [0, 1, 2]),
        ("who wrote émiles", [1, 2]),
        ("anywho wrote émile in 1770", []),
        ("guess who", []),
        ("wrote émile", []),
        ("?!", []),
        ("7, 7 and 7", [3]),
        ("x" * 32, []),
        ("x" * 31, [5]),
    ]
    docs = corpus(scattered, [text for text, _ in cases]).coalesce(1)
    benchmark = create_df(scattered, BENCHMARK_SCHEMA, list(enumerate(items)))
    actual = rows(find_leaks(docs, benchmark, max_index_chars=max_index_chars))
    assert [row[1:] for row in actual] == [
        (bool(ids), ids, 0 if ids else None) for _, ids in cases
    ]


def test_excerpt_detection_is_independent_of_offset(spark):
    item = "".join(random.Random(1).choices("abcdefghijklmnopqrstuvwxyz", k=200))
    excerpts = [
        item[i : i + size] for size in (58, 59) for i in range(len(item) - size + 1)
    ]
    docs = corpus(spark, [f"0123456789 {excerpt} 0123456789" for excerpt in excerpts])
    actual = rows(find_leaks(docs, create_df(spark, BENCHMARK_SCHEMA, [(1, item)])))
    assert [row[1] for row in actual] == [len(excerpt) == 59 for excerpt in excerpts]


def test_empty_tables(spark):
    empty_benchmark = create_df(spark, BENCHMARK_SCHEMA, [])
    assert rows(find_leaks(corpus(spark, [generate_text(1, 50)]), empty_benchmark)) == [
        (0, False, [], None)
    ]
    assert (
        rows(
            find_leaks(
                corpus(spark, []),
                create_df(spark, BENCHMARK_SCHEMA, [(1, generate_text(1, 50))]),
            )
        )
        == []
    )


def test_config_rejects_qgram_too_long_for_error_rate():
    with pytest.raises(ValueError, match="q is too long"):
        MatchConfig(error_rate=0.2)


@pytest.mark.parametrize("operator", [find_leaks, drop_leaks])
def test_plan_evaluates_udf_once_without_shuffle(scattered, operator, capsys):
    benchmark = create_df(
        scattered, "item_id long, text string", [(1, generate_text("item", 30))]
    )
    operator(materialize(make_edge_case_corpus(scattered)), benchmark).explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("ArrowEvalPython") == plan.count("apply(") == 1
        and "Exchange" not in plan
    )
