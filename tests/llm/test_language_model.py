"""Test the Bloom filter language model against a dictionary-based reference."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from hearthstat.llm import language_model
from hearthstat.llm.bloom import BloomFilter, quantize
from hearthstat.llm.language_model import fit_language_model, score_texts
from tests.llm.support import (
    corpus,
    sort_rows,
    make_edge_case_corpus,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import approx_row, rows


def ngrams_per_token(text, order):
    tokens = [
        "",
        *split_words("".join(c.lower() if c.isascii() else c for c in text or "")),
        "",
    ]
    for end in range(2, len(tokens) + 1):
        yield [tuple(tokens[end - n : end]) for n in range(1, min(order, end) + 1)]


def brute_force(training_texts, documents, order, weight):
    counts = Counter(
        g
        for text in training_texts
        for ngrams in ngrams_per_token(text, order)
        for g in ngrams
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    total = sum(unigram_counts) + 0.5 * (len(unigram_counts) + 1)

    def get_quantized_count(ngram):
        lower_bound = 2 ** (counts[ngram].bit_length() - 1)
        return (lower_bound + 2 * lower_bound - 1) / 2 if counts[ngram] else 0

    for doc_id, text, *_ in documents:
        token_counts, score = [], 0.0
        for unigram, *higher_order_ngrams in ngrams_per_token(text, order):
            token_counts.append(counts[unigram])
            probability = min((get_quantized_count(unigram) + 0.5) / total, 1)
            for ngram in (g for g in higher_order_ngrams if counts[g[:-1]]):
                probability += weight * (
                    get_quantized_count(ngram) / get_quantized_count(ngram[:-1])
                    - probability
                )
            score += math.log10(probability)
        unigram_score = sum(math.log10((count + 0.5) / total) for count in token_counts)
        yield doc_id, len(token_counts), sum(
            map(bool, token_counts)
        ), unigram_score, score


def test_bloom_filter_never_undercounts_and_rarely_overcounts():
    rng = np.random.default_rng(1)
    keys = rng.integers(0, 2**64, 40_000, np.uint64)
    counts = rng.zipf(2, 20_000)
    bloom_filter = BloomFilter.build(keys[:20_000], counts, 5)
    overcounts = bloom_filter.levels(keys) - np.append(
        quantize(counts), np.zeros(20_000)
    )
    assert overcounts.min() == 0 and (overcounts > 0).mean() < 0.04
    assert len(bloom_filter.bits) < 2 * len(counts)


@pytest.mark.parametrize("order", [1, 3])
def test_scores_match_quantized_reference_with_many_hashes(
    scattered, monkeypatch, order
):
    monkeypatch.setattr(language_model, "_GRAMS_PER_SHARD", 10_000)
    training_rows = [*make_edge_case_rows(), (8, "BA De fi É"), (9, "ba de " * 40)]
    documents = [
        *training_rows,
        (10, generate_text("new", 200)),
        (11, "ba de fi é unseen"),
    ]
    model = fit_language_model(
        make_edge_case_corpus(scattered, training_rows), order, 0.3, n_hashes=28
    )
    actual = rows(
        score_texts(
            make_edge_case_corpus(scattered, documents), model, max_common_tokens=500
        )
    )
    expected = brute_force([row[1] for row in training_rows], documents, order, 0.3)
    assert actual == [approx_row(row, 1e-9) for row in sort_rows(expected)]


@pytest.mark.parametrize("training", ["doc_id % 5 != 1", "doc_id = 8", "false"])
def test_scores_match_when_filter_is_too_large_to_broadcast(
    scattered, monkeypatch, training
):
    """The `doc_id = 8` case has so few distinct n-grams that most shards are empty."""
    monkeypatch.setattr(language_model, "_GRAMS_PER_SHARD", 5_000)
    monkeypatch.setattr(language_model, "CHUNK_BYTES", 3_000)
    extra_rows = [(10 + seed, generate_text(seed % 40, 60)) for seed in range(120)]
    docs = make_edge_case_corpus(
        scattered, [*make_edge_case_rows(), (8, "ba " * 30_000), *extra_rows]
    )
    model = fit_language_model(docs.filter(training), order=3)
    expected = [approx_row(row, 1e-12) for row in rows(score_texts(docs, model))]
    assert rows(score_texts(docs, model, max_filter_bytes=-1)) == expected


def test_shard_bits_are_independent_of_batching(spark, scattered):
    texts = [f"ba de {generate_text(seed, 5)}" for seed in range(200)]
    single_batch_model = fit_language_model(corpus(spark, texts).coalesce(1))
    multi_batch_model = fit_language_model(corpus(scattered, texts).repartition(40))
    assert rows(multi_batch_model.shards) == rows(single_batch_model.shards)


def test_held_out_sentences_score_higher_than_reversed_sentences(spark):
    rng = random.Random(1)
    slots = [
        ["the", "a"],
        ["cat", "dog", "hen"],
        ["sees", "likes"],
        ["some", "no"],
        ["corn", "rain"],
    ]
    texts = [" ".join(rng.choice(slot) for slot in slots * 3) for _ in range(110)]
    model = fit_language_model(corpus(spark, texts[10:]))
    reversed_texts = [" ".join(reversed(text.split())) for text in texts[:10]]
    actual = rows(score_texts(corpus(spark, texts[:10] + reversed_texts), model))
    for (*_, baseline, score), (*_, reversed_baseline, reversed_score) in zip(
        actual[:10], actual[10:]
    ):
        assert (
            score > baseline == pytest.approx(reversed_baseline)
            and baseline > reversed_score
        )


def test_empty_tables(spark):
    model = fit_language_model(corpus(spark, []))
    assert rows(score_texts(corpus(spark, ["a b"]), model)) == [(0, 3, 0, 0.0, 0.0)]
    assert rows(score_texts(corpus(spark, []), model)) == []
    assert rows(score_texts(corpus(spark, []), model, max_filter_bytes=-1)) == []
