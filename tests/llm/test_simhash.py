"""Test SimHash fingerprints, covering masks and near-duplicate groups against brute force."""

import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from hearthstat.llm.components import connected_components
from hearthstat.llm.simhash import (
    build_covering_masks,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.llm.support import (
    corpus,
    sort_rows,
    make_edge_case_corpus,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import create_df, rows


def simhash(text):
    words = split_words("".join(c.lower() if c.isascii() else c for c in text or ""))
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_components(fingerprints, radius):
    labels = list(range(len(fingerprints)))
    for a, b in combinations(range(len(fingerprints)), 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius and labels[
            a
        ] != labels[b]:
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return labels


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_flips_within_hamming_radius(radius):
    for fixed_bits in (0, build_covering_masks(radius)[0]):
        masks = build_covering_masks(radius, fixed_bits)
        for flipped_bits in combinations(
            [1 << i for i in range(64) if not fixed_bits >> i & 1], radius
        ):
            assert any(mask & sum(flipped_bits) == 0 for mask in masks)


def test_path_and_star_graphs_each_form_one_component(scattered):
    edges = (
        [(n, n + 1) for n in range(12)] + [(100, n) for n in range(101, 140)] + [(7, 7)]
    )
    actual = rows(connected_components(create_df(scattered, "a long, b long", edges)))
    assert [node for node, _ in actual] == [*range(13), *range(100, 140)]
    assert (
        len({(node < 100, label) for node, label in actual})
        == len(dict(map(reversed, actual)))
        == 2
    )


def test_groups_match_brute_force_when_buckets_overflow(scattered):
    rng = random.Random(3)
    base_words = generate_text("base", 250).split()

    def make_near_duplicate():
        pos = rng.randrange(len(base_words))
        return " ".join([*base_words[:pos], str(rng.random()), *base_words[pos + 1 :]])

    texts = [make_near_duplicate() for _ in range(150)] + [
        generate_text(seed, 30) for seed in range(20)
    ]
    texts += [
        " ".join(base_words),
        "  ".join(base_words),
        "Two WORDS",
        "two\twords",
        "É",
        "é",
        "",
        None,
    ]
    fingerprints = [simhash(text) for text in texts]
    expected = brute_force_components(fingerprints, 2)
    groups = group_near_duplicates(corpus(scattered, texts), max_bucket=8)
    actual = rows(groups, "doc_id", "fingerprint", "component_id")
    assert [(fingerprint % 2**64, group) for _, fingerprint, group in actual] == list(
        zip(fingerprints, expected)
    )
    assert 25 < len(set(expected)) < len(set(fingerprints)) - 25


def test_keeps_one_edge_case_row_per_duplicate_group(spark):
    docs = make_edge_case_corpus(spark)
    input_rows = make_edge_case_rows()
    deduped_docs = drop_near_duplicates(docs)
    actual = rows(deduped_docs, "doc_id", "text")
    assert deduped_docs.dtypes == docs.dtypes
    assert actual == sort_rows(input_rows[i][:2] for i in (0, 3, 4, 5, 6, 7, 9))


def test_empty_corpus_returns_no_rows(spark):
    assert rows(drop_near_duplicates(corpus(spark, []))) == []
