"""Test source mixing against hand-computed targets and trace blocks back to their documents."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from hearthstat.llm import mixing
from hearthstat.llm.mixing import (
    build_block_texts,
    assign_cyclic_weights,
    mix_sources,
    permute,
    count_sampled_words,
)
from tests.llm.support import (
    corpus,
    sort_rows,
    make_edge_case_corpus,
    make_edge_case_rows,
    split_words,
)
from tests.support import create_df, rows

# In code-point order, the sources get weights 5, 2, 1 and 5 and share a budget of 150% of 4,400
# words. The first and last are capped at twice their size. Of the remaining 5,800 words, "a" would
# get 3,867 but is capped at 2,000.
SOURCE_SIZES = {"Z": 300, "a": 1000, "é": 3000, None: 100}
SOURCE_TARGETS = {"Z": 600, "a": 2000, "é": 3800, None: 200}


def make_numbered_word_docs():
    """Build documents of 13 and 37 words, where each word encodes its document ID and position."""
    sources = [
        source for source, size in SOURCE_SIZES.items() for _ in range(size // 25)
    ]
    return [
        (
            doc_id,
            " ".join(f"{doc_id}:{pos}" for pos in range(37 if doc_id % 2 else 13)),
            "en",
            source,
        )
        for doc_id, source in enumerate(sources)
    ]


def run_mix_sources(docs, **options):
    weights = assign_cyclic_weights(docs, (5, 2, 1))
    return mix_sources(docs, weights, block_tokens=16, shard_blocks=50, **options)


@given(st.integers(1, 3000), st.integers(0, 2**64 - 1))
def test_permute_is_bijective_for_any_size_and_key(size, key):
    permuted = permute(
        np.arange(size), np.full(size, size), np.full(size, key, np.uint64)
    )
    assert sorted(permuted) == list(range(size))
    assert size < 100 or (permuted == np.arange(size)).mean() < 0.2


def test_blocks_match_source_targets_and_are_deterministic(
    spark, scattered, monkeypatch
):
    monkeypatch.setattr(mixing, "_SLOTS_PER_TASK", 150)
    docs = corpus(scattered, make_numbered_word_docs())
    mix = run_mix_sources(docs)
    report = count_sampled_words(mix).collect()
    blocks = build_block_texts(mix, docs).collect()
    assert {row.source: row.source_size for row in report} == SOURCE_SIZES
    assert {row.source: row.target for row in report} == pytest.approx(SOURCE_TARGETS)
    assert (
        Counter(block.source for block in blocks for _ in block.text.split())
        == SOURCE_TARGETS
    )

    word_counts = Counter(word for block in blocks for word in block.text.split())
    counts_by_doc = Counter(
        int(word.partition(":")[0]) for word in word_counts.elements()
    )
    assert counts_by_doc == {row.doc_id: row.taken for row in report}
    assert set(word_counts.values()) == {1, 2} and len(word_counts) == 4400
    assert sum(block.n_tokens != 16 for block in blocks) <= 2 * len(SOURCE_SIZES)
    texts = [row[1] for row in make_numbered_word_docs()]
    for block in blocks:
        assert block.n_tokens == len(block.text.split()) <= 16
        assert all(
            line in texts[doc_id]
            for doc_id, line in zip(block.doc_ids, block.text.split("\n"))
        )

    for shard in {block.shard for block in blocks}:
        shard_blocks = [block for block in blocks if block.shard == shard]
        assert sorted(block.position for block in shard_blocks) == list(
            range(len(shard_blocks))
        )
        assert (
            40 <= len(shard_blocks) <= 52
            and 0.3 < np.mean([block.source == "é" for block in shard_blocks]) < 0.85
        )

    assert rows(
        run_mix_sources(corpus(spark, make_numbered_word_docs()[::-1])).pieces
    ) == rows(mix.pieces)
    assert rows(run_mix_sources(docs, seed=1).pieces) != rows(mix.pieces)


def test_handles_edge_case_rows_and_missing_source_weight(spark):
    docs = make_edge_case_corpus(spark)
    mix = mix_sources(
        docs, create_df(spark, "source string, weight int", [("web", 1), (None, 3)])
    )
    sizes = [
        (i, len(split_words(text)), source)
        for i, text, _, source in set(make_edge_case_rows())
    ]
    expected = [(i, size, 2 * size * (source == "web")) for i, size, source in sizes]
    assert rows(count_sampled_words(mix), "doc_id", "size", "taken") == sort_rows(
        expected
    )
    block_sizes = [
        len(block.text.split()) for block in build_block_texts(mix, docs).collect()
    ]
    assert sum(block_sizes) == sum(n_sampled for *_, n_sampled in expected)


def test_empty_corpus_returns_no_rows(spark):
    docs = corpus(spark, [])
    mix = run_mix_sources(docs)
    assert rows(count_sampled_words(mix)) == rows(build_block_texts(mix, docs)) == []
