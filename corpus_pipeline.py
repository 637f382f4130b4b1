"""Five-stage pipeline that turns raw documents into mixed training blocks.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All stages except the last preserve their input columns, including any extra ones. Null text is
treated as empty, and a null id, language or source is treated as a regular value. Empty input
produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthstat.llm.decontamination import drop_leaks
from hearthstat.llm.documents import read
from hearthstat.llm.line_dedup import drop_duplicate_lines
from hearthstat.llm.mixing import build_block_texts, assign_cyclic_weights, mix_sources
from hearthstat.llm.quality_classifier import drop_low_quality, fit_quality
from hearthstat.llm.queries import SOURCE_WEIGHTS
from hearthstat.llm.simhash import drop_near_duplicates
from hearthstat.runtime import materialize_result, release


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier co-trained on `docs` and `labels`.

    Duplicate rows get the same classification.
    """
    return drop_low_quality(docs, fit_quality(docs, read(spark, sf_dir, "labels")))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate line sequences, keeping the first occurrence.

    All rows are preserved, even if their text becomes empty.
    """
    return drop_duplicate_lines(docs)


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster. Texts with no words form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the `benchmark` table."""
    return drop_leaks(docs, read(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build training blocks with `shard`, `position`, `source`, `n_tokens`, `doc_ids` and `text`.

    Duplicate rows count as one document, and texts with no words are excluded.
    """
    return build_block_texts(
        mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)), docs
    )


STAGES = [
    ("quality_classifier", classify_quality),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_near_copies),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet."""
    docs, materialized = read(spark, sf_dir), []
    for _, stage in STAGES:
        docs = materialize_result(stage, spark, docs, sf_dir)
        release(*materialized)
        materialized = [docs]
    return docs
