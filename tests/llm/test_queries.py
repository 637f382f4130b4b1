"""Test the corpus jobs on the shared tables against SQL, brute force or held-out labels."""

import os
import zlib
from hashlib import sha256

import duckdb
import pytest

from hearthstat.llm import queries
from hearthstat.llm.documents import read
from hearthstat.runtime import run_concurrently


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.mark.parametrize(
    ("job", "flagged", "bad", "recall"),
    [
        (queries.toxicity_scores, "predicted = 1", "toxic = 1", 0.85),
        (queries.quality_scores, "NOT kept", "quality = 0", 0.95),
    ],
)
def test_classifier_recall_and_false_positive_rate_on_held_out_labels(
    spark, job, flagged, bad, recall
):
    large_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored_docs = job(spark, large_dir).join(read(spark, large_dir, "labels"), "doc_id")
    predictions = scored_docs.selectExpr(
        "doc_id", "held_out", f"{bad} AS bad", f"{flagged} AS hit"
    ).toPandas()
    assert list(predictions["held_out"]) == [
        zlib.crc32(b"%d" % n) % 5 == 0 for n in predictions["doc_id"]
    ]
    positive_rates = predictions[predictions["held_out"]].groupby("bad")["hit"].mean()
    assert positive_rates[True] >= recall and positive_rates[False] <= 0.01
