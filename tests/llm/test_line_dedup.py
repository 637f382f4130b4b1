"""Test prefix doubling and line deduplication against brute-force references."""

import random
from os.path import commonprefix

import pytest

from hearthstat.llm.line_dedup import dedup_lines, drop_duplicate_lines
from hearthstat.llm.prefix_doubling import suffix_array
from tests.llm.support import (
    corpus,
    sort_rows,
    make_edge_case_corpus,
    make_edge_case_rows,
    generate_text,
)
from tests.support import create_df, rows

LINES_WITH_WORDS = ["", "a", "bb", "héé", "a line that is long"]
LINES_WITHOUT_WORDS = ["", "}", "--", "«…»", "- - - - - - - - - -"]


def brute_force(texts, min_lines, min_chars):
    def is_removable(run):
        return sum(map(len, run)) + len(run) >= min_chars or any(
            map(str.isalnum, "".join(run))
        )

    seen = set()
    for text in texts:
        lines, duplicate_indices = text.split("\n"), set()
        for start in range(len(lines)):
            for end in range(start + min_lines, len(lines) + 1):
                run = tuple(lines[start:end])
                if run in seen and is_removable(run):
                    duplicate_indices.update(range(start, end))
                seen.add(run)
        yield "\n".join(
            line for i, line in enumerate(lines) if i not in duplicate_indices
        ), len(lines)


def test_suffix_array_and_lcp_match_brute_force(scattered):
    rng = random.Random(1)
    texts = [b"mississippi", b"a" * 13, b"a" * 13, b"b", b"xmississippi"]
    texts += [bytes(rng.choices(b"ab", k=16)) for _ in range(6)]
    symbol_rows = [
        (n, pos, symbol)
        for n, text in enumerate(texts)
        for pos, symbol in enumerate(text)
    ]
    suffixes = sorted((texts[n][pos:], n, pos) for n, pos, _ in symbol_rows)
    expected = [
        (
            rank,
            n,
            pos,
            len(commonprefix([suffix, suffixes[rank - 1][0]])) if rank else 0,
        )
        for rank, (suffix, n, pos) in enumerate(suffixes)
    ]
    actual = suffix_array(
        create_df(scattered, "n long, position int, symbol long", symbol_rows), ["n"]
    )
    assert rows(actual, "place", "n", "position", "shared") == expected


@pytest.mark.parametrize(
    ("min_lines", "min_chars", "pool"),
    [(1, 12, LINES_WITH_WORDS), (3, 1, LINES_WITH_WORDS), (1, 12, LINES_WITHOUT_WORDS)],
)
def test_dedup_lines_matches_brute_force(scattered, min_lines, min_chars, pool):
    rng = random.Random(min_lines)

    def generate_line():
        return rng.choice(pool) if rng.random() < 0.85 else str(rng.random())

    texts = [
        "\n".join(generate_line() for _ in range(rng.randint(1, 8))) for _ in range(80)
    ]
    texts += [texts[3], texts[3], "\n".join("x" * 8)]
    actual = rows(dedup_lines(corpus(scattered, texts), min_lines, min_chars))
    assert [row[1:3] for row in actual] == list(
        brute_force(texts, min_lines, min_chars)
    )
    assert sum(row[1] != text for row, text in zip(actual, texts)) > 20


def test_short_duplicate_lines_are_removed_only_if_they_contain_words(spark):
    # The boilerplate notices are synthetic.
    common_line = "All rights reserved."
    rare_line = "Меню"
    texts = [f"top {n}\n{common_line}\nbody {n}\n\n}}" for n in range(30)]
    texts += [f"{rare_line}\none\n{rare_line}", f"two\n{rare_line}"]
    expected = [texts[0], *(f"top {n}\nbody {n}\n\n}}" for n in range(1, 30))]
    expected += [f"{rare_line}\none", "two"]
    assert rows(dedup_lines(corpus(spark, texts)), "doc_id", "text") == list(
        enumerate(expected)
    )


def test_preserves_schema_and_first_occurrence_for_edge_case_rows(spark):
    notice = generate_text("notice", 12)
    notice_rows = [
        (None, f"{notice}\nlast"),
        (21, f"{notice}\n}}\nown\n}}"),
        (20, f"top\n{notice}\n}}"),
    ]
    docs = make_edge_case_corpus(
        spark, [*make_edge_case_rows(), *notice_rows, (22, notice)]
    )
    deduped_docs = drop_duplicate_lines(docs)
    deduped_notice_rows = [(None, "last"), (21, "own\n}"), notice_rows[2], (22, "")]
    expected = [
        (i, text, text and len(text) or 0)
        for i, text, *_ in make_edge_case_rows() + deduped_notice_rows
    ]
    expected = [(i, text, None if text is None else size) for i, text, size in expected]
    assert deduped_docs.dtypes == docs.dtypes
    assert rows(deduped_docs, "doc_id", "text", "n_chars") == sort_rows(expected)


def test_empty_corpus_returns_no_rows(spark):
    assert rows(dedup_lines(corpus(spark, []))) == []
