"""Test held-out accuracy of the toxicity classifier and the effect of counterfactual pairing.

The abusive sentences are synthetic test data.
"""

import random

from hearthstat.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.support import (
    corpus,
    make_edge_case_corpus,
    make_edge_case_rows,
    generate_text,
)
from tests.support import collect_column, create_df, rows

LABEL_SCHEMA = "doc_id long, toxic int"


def biased_examples(spark):
    """Build documents and labels where two identity terms appear only in toxic texts.

    Some of the insults are too rare for the model to learn.
    """
    rng, texts, labels = random.Random(1), [], []
    for n in range(400):
        is_toxic = n % 4 == 0
        identity_term = rng.choice(["gay", "muslim", "tall"]) if is_toxic else "tall"
        remark = rng.choice(
            ["idiots", "morons", "scum"] if is_toxic else ["here", "kind", "busy"]
        )
        if n % 16 == 0:
            identity_term = rng.choice(["gay", "muslim"])
            remark = f"{n}slur"
        texts.append(
            f"{generate_text(n, 20)}. Those {identity_term} people are {remark}!"
        )
        labels.append((n, int(is_toxic)))
    return corpus(spark, texts), create_df(spark, LABEL_SCHEMA, labels)


def test_counterfactual_pairing_reduces_identity_bias_and_still_detects_insults(spark):
    docs, labels = biased_examples(spark)
    neutral = ["My neighbour is a gay Muslim.", "My neighbour is a straight Hindu."]
    abusive = [
        "What IDIOTS.",
        "You gay morons",
        f"{generate_text('padding', 30_000)} (scum)",
    ]
    held_out = corpus(spark, neutral + abusive)
    baseline_scores, paired_scores = (
        collect_column(
            score_toxicity(held_out, fit_toxicity(docs, labels, pairing=weight)),
            "score",
            "doc_id",
        )
        for weight in (0.0, 1.0)
    )
    assert baseline_scores[0] > 0.5 > 10 * baseline_scores[1]
    assert (
        max(paired_scores[:2]) < 0.1 and abs(paired_scores[0] - paired_scores[1]) < 0.02
    )
    assert min(paired_scores[2:]) > 0.5


def test_model_fit_on_capped_sample_is_independent_of_partitioning(spark, scattered):
    default_model, repartitioned_model = (
        fit_toxicity(*biased_examples(session), max_labelled=150, max_features=20)
        for session in (spark, scattered)
    )
    assert default_model == repartitioned_model and 0 < len(default_model.weights) <= 20


def test_scores_every_row_with_edge_case_documents_and_labels(spark):
    labels = [
        (1, 0),
        (2, 0),
        (3, None),
        (None, 1),
        (4, 0),
        (4, 1),
        (5, 0),
        (6, 0),
        (7, 1),
        (99, 1),
    ]
    docs = make_edge_case_corpus(spark)
    actual = rows(
        score_toxicity(docs, fit_toxicity(docs, create_df(spark, LABEL_SCHEMA, labels)))
    )
    assert len(actual) == len(make_edge_case_rows()) and all(
        0 <= score <= 1 for _, score in actual
    )
    assert dict(actual)[1] == dict(actual)[2] and actual[-1] == actual[-2]


def test_empty_tables(spark):
    model = fit_toxicity(corpus(spark, []), create_df(spark, LABEL_SCHEMA, []))
    assert rows(score_toxicity(corpus(spark, ["any", None]), model)) == [
        (0, 0.5),
        (1, 0.5),
    ]
    assert rows(score_toxicity(corpus(spark, []), model)) == []
