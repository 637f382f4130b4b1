"""Test difference cover suffix sorting and substring deduplication against brute force."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from hearthstat.llm import substring_dedup
from hearthstat.llm.difference_cover import rank_suffixes
from hearthstat.llm.substring_dedup import WindowConfig, dedup_substrings
from tests.llm.support import (
    corpus,
    sort_rows,
    make_edge_case_corpus,
    make_edge_case_rows,
    generate_text,
)
from tests.support import create_df, rows


def brute_force(documents, length):
    encoded = [(doc[0], (doc[1] or "").encode()) for doc in documents]
    window_counts = Counter(
        data[pos : pos + length] for _, data in encoded for pos in range(len(data))
    )
    for doc_id, data in encoded:
        spans = []
        for pos in range(len(data) - length + 1):
            if window_counts[data[pos : pos + length]] > 1:
                start = spans.pop()[0] if spans and spans[-1][1] >= pos else pos
                spans.append((start, pos + length))
        bounds = [0, *(bound for span in spans for bound in span), len(data)]
        deduped_bytes = b"".join(
            data[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )
        yield doc_id, len(data), spans, deduped_bytes


def test_rank_equals_number_of_smaller_suffixes(scattered):
    rng = random.Random(1)
    texts = ["mississippi", "a" * 20, "a" * 20, "b", "".join(rng.choices("ab", k=27))]
    symbol_rows = [
        (n, pos, symbol)
        for n, text in enumerate(texts)
        for pos, symbol in enumerate(text)
    ]
    suffixes = sorted(texts[n][pos:] for n, pos, _ in symbol_rows)
    ranks = rank_suffixes(
        create_df(scattered, "sequence long, position int, symbol string", symbol_rows),
        27,
    )
    assert rows(ranks) == [
        (n, pos, suffixes.index(texts[n][pos:])) for n, pos, _ in symbol_rows
    ]


@given(st.integers(2, 40), st.text("ab\0", min_size=40, max_size=200), st.booleans())
def test_symbol_fits_its_windows_and_determines_next_anchor(length, text, sparse):
    config = WindowConfig(length, sparse)
    data = text.encode()
    anchors, range_starts, range_stops = config.anchors(data)
    anchor_windows = [
        (anchor, start)
        for anchor, *span in zip(anchors, range_starts, range_stops)
        for start in range(*span)
    ]
    assert [start for _, start in anchor_windows] == list(range(len(data) - length + 1))
    anchor_width = config.hashed if sparse else config.symbol
    assert all(
        start <= anchor and anchor + anchor_width <= start + length
        for anchor, start in anchor_windows
    )
    gaps = {}
    for anchor, next_anchor in zip(anchors, [*anchors[1:], None]):
        if anchor + config.symbol <= len(data):
            assert (
                gaps.setdefault(
                    data[anchor : anchor + config.symbol], next_anchor - anchor
                )
                == next_anchor - anchor
            )


def test_dense_duplicates_match_brute_force_across_tasks_and_blocks(scattered):
    rng = random.Random(2)

    def generate_noise(size):
        return "".join(rng.choices("ab\0é", weights=[8, 8, 1, 1], k=size))

    shared_text = generate_noise(21)
    texts = [generate_noise(rng.randint(0, 90)) for _ in range(60)] + [
        "ab" * 40,
        "c" * 17,
        "d" * 16,
    ]
    texts += [
        generate_noise(9) + shared_text[rng.randint(0, 4) :] + generate_noise(9)
        for _ in range(50)
    ]
    actual = dedup_substrings(corpus(scattered, texts), 16)
    assert rows(actual) == list(brute_force(enumerate(texts), 16))


def test_handles_edge_case_rows_and_duplicates_at_length_threshold(spark):
    threshold_text, short_text = (
        generate_text(seed, 200).encode("ascii", "ignore").decode()[:400]
        for seed in (1, 2)
    )
    documents = make_edge_case_rows() + [
        (10, f"<{threshold_text}> {short_text[:-1]}!"),
        (11, f"[{threshold_text}]/{short_text[:-1]}?"),
        (12, make_edge_case_rows()[4][1][15_000:36_000]),
        (13, "so " * 200),
        (14, threshold_text[:200]),
        (15, threshold_text[200:]),
    ]
    actual = rows(dedup_substrings(make_edge_case_corpus(spark, documents)))
    assert actual == sort_rows(brute_force(documents, 400))
    assert [spans for doc_id, _, spans, _ in actual if doc_id in (10, 14)] == [
        [(1, 401)],
        [],
    ]


def test_empty_corpus_returns_no_rows_and_invalid_length_raises(spark):
    assert rows(dedup_substrings(corpus(spark, []))) == []
    with pytest.raises(ValueError):
        dedup_substrings(corpus(spark, []), 1)


def test_removes_periodic_runs_and_matching_windows_in_other_documents(spark):
    rng = random.Random(3)
    patterns = ["-", "ab", "é ", "spam ", "aab", "abcabd", generate_text("pattern", 3)]

    def generate_periodic_run():
        return (rng.choice(patterns) * 300)[
            rng.randrange(5) : rng.choice([20, 45, 60, 299])
        ]

    texts = [
        "".join(
            generate_periodic_run() + generate_text(rng.random(), n % 9)
            for _ in range(4)
        )
        for n in range(60)
    ]
    texts += ["xyz" * 7000, f"({'yzx' * 13}y)", f"({'zxy' * 13})", "=" * 41, "+" * 40]
    actual = dedup_substrings(corpus(spark, texts), 40).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), row.kept)
        for row in actual
    ]
    assert sorted(actual) == list(brute_force(enumerate(texts), 40))


def test_suffix_count_is_independent_of_single_character_run_length():
    runs = pa.array([b"-" * 1_000, b"-" * 16_000])
    short_run, long_run = substring_dedup._parse_passages(
        runs, substring_dedup.WindowConfig(400, sparse=True)
    )
    assert short_run[0] == long_run[0] == b"-" * 402 and short_run[2:] == long_run[2:]
