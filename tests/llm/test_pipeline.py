"""End-to-end tests of the five-stage pipeline, with one case per stage plus edge-case rows."""

import pytest

import corpus_pipeline
from hearthstat.runtime import materialize
from tests.llm.support import (
    corpus,
    make_edge_case_corpus,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import create_df, rows

NOTICE = generate_text("notice", 12)
ITEM = generate_text("item", 40)
CLEAN, JUNK = range(100, 160), range(200, 220)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    documents = [
        (n, f"{generate_text(n, 120, 30)}\n{NOTICE}", "en", f"site{n % 3}")
        for n in CLEAN
    ]
    documents += [
        (n, generate_text(n, 120).replace(" ", "$$$ "), "en", "site0") for n in JUNK
    ]
    documents += [
        (300, generate_text(101, 120, 30).replace("\n", " ")),
        (301, f"{generate_text(0, 90, 30)} {ITEM}"),
    ]
    labels = [
        (n, int(n not in JUNK)) for n in [*range(8), *CLEAN[::2], *JUNK[::2], 300]
    ]
    tables = {
        "documents": make_edge_case_corpus(spark, documents + make_edge_case_rows()),
        "labels": create_df(spark, "doc_id long, quality int", labels),
        "benchmark": create_df(spark, "item_id long, text string", [(1, ITEM)]),
    }
    input_dir = tmp_path_factory.mktemp("corpus")
    for name, table in tables.items():
        table.write.parquet(str(input_dir / f"{name}.parquet"))
    return str(input_dir)


def test_each_stage_processes_previous_stage_output(spark, folder, monkeypatch):
    stage_inputs = []

    def spy_on(stage):
        def wrapper(session, docs, sf_dir):
            assert (
                docs.inputFiles() and docs.dtypes == make_edge_case_corpus(spark).dtypes
            )
            stage_inputs.append(rows(docs, "doc_id", "text"))
            return stage(session, docs, sf_dir)

        return wrapper

    stages = [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    blocks = corpus_pipeline.run(spark, folder).collect()

    raw_ids, filtered_ids, line_dedup_ids, near_dedup_ids, clean_ids = (
        {n for n, _ in docs if n} for docs in stage_inputs
    )
    assert (raw_ids - filtered_ids, filtered_ids - line_dedup_ids) == (set(JUNK), set())
    assert [n for n, text in stage_inputs[2] if NOTICE in (text or "")] == [100]
    assert (line_dedup_ids - near_dedup_ids, near_dedup_ids - clean_ids) == (
        {2, 3, 300},
        {301},
    )
    assert len(set(stage_inputs[3])) == len(stage_inputs[3])
    assert {n for block in blocks for n in block.doc_ids} == clean_ids - {1} | {None}
    n_words = sum(len(split_words(text)) for _, text in stage_inputs[4])
    assert sum(len(block.text.split()) for block in blocks) == pytest.approx(
        1.5 * n_words, abs=3
    )


def test_empty_corpus_returns_no_blocks(spark, folder):
    docs = corpus(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, folder))
    assert rows(docs) == []
