"""Test held-out accuracy of the co-trained classifier. The low-quality texts are synthetic."""

import pytest

from hearthstat.llm.quality_classifier import (
    drop_low_quality,
    fit_quality,
    score_quality,
)
from tests.llm.support import (
    corpus,
    make_edge_case_corpus,
    make_edge_case_rows,
    generate_text,
)
from tests.support import create_df, rows

LABEL_SCHEMA = "doc_id long, quality int"


def make_page(doc_id):
    """Generate page text. Every fourth page is a single line corrupted in one of three ways."""
    text = generate_text(doc_id, 60 + doc_id % 90, 20)
    if doc_id % 4:
        return text
    corruptions = [
        lambda word: f"{word}$$$",
        lambda word: f"{word.upper()}!!",
        lambda word: f"{word} " * 9,
    ]
    return " ".join(map(corruptions[doc_id % 3], text.split()))


def test_co_training_with_few_labels_classifies_held_out_documents(scattered):
    docs = corpus(scattered, [make_page(n) for n in range(600)])
    labels = create_df(
        scattered, LABEL_SCHEMA, [(n, int(n % 4 > 0)) for n in range(200)]
    )
    model = fit_quality(docs, labels, rounds=2, max_labelled=80)
    held_out = score_quality(docs, model).filter("doc_id >= 200").collect()
    for score_col in ("score", "content_score", "metadata_score"):
        assert (
            sum((row[score_col] >= 0.5) == (row.doc_id % 4 > 0) for row in held_out)
            >= 0.98 * 400
        )
    first_round, second_round = model.exchanged
    assert all(
        0 < first_round[view] < second_round[view] <= 80
        for view in ("content", "metadata")
    )
    filtered_docs = drop_low_quality(docs, model).filter("doc_id >= 200")
    assert rows(filtered_docs, "doc_id") == sorted(
        (row.doc_id,) for row in held_out if row.kept
    )


@pytest.mark.parametrize(
    ("label", "kept"),
    [(None, len(make_edge_case_rows())), (1, len(make_edge_case_rows())), (0, 0)],
)
def test_handles_edge_case_rows_with_single_class_or_missing_labels(spark, label, kept):
    labels = [(n, label) for n in (1, 2, 5, 6, 7, 7, 99, None)] + [(4, 0), (4, 1)]
    docs = make_edge_case_corpus(spark)
    actual = drop_low_quality(
        docs, fit_quality(docs, create_df(spark, LABEL_SCHEMA, labels), rounds=1)
    )
    assert (actual.dtypes, len(actual.collect())) == (docs.dtypes, kept)


def test_empty_corpus_returns_no_rows(spark):
    docs = corpus(spark, [])
    assert (
        rows(
            score_quality(
                docs, fit_quality(docs, create_df(spark, LABEL_SCHEMA, []), rounds=1)
            )
        )
        == []
    )
