"""Jobs that run each corpus operator with production parameters on a directory of tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, lit

from hearthstat.functions.expressions import alias_columns
from hearthstat.llm.arrays import covered_length
from hearthstat.llm.decontamination import find_leaks
from hearthstat.llm.documents import in_fold, read
from hearthstat.llm.language_model import fit_language_model, score_texts
from hearthstat.llm.line_dedup import dedup_lines
from hearthstat.llm.mixing import (
    assign_cyclic_weights,
    mix_sources,
    count_sampled_words,
)
from hearthstat.llm.quality_classifier import fit_quality, score_quality
from hearthstat.llm.quality_rules import apply_quality_rules
from hearthstat.llm.simhash import group_near_duplicates
from hearthstat.llm.substring_dedup import dedup_substrings
from hearthstat.llm.toxicity import fit_toxicity, score_toxicity

SOURCE_WEIGHTS = (5, 2, 1)
# Folds held out for model evaluation. Each contains a fifth of the documents.
CLASSIFIER_FOLD = 0
LANGUAGE_MODEL_FOLD = 1


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic, training without the held-out labels."""
    docs = read(spark, data_dir)
    held_out = in_fold(CLASSIFIER_FOLD)
    model = fit_toxicity(docs, read(spark, data_dir, "labels").filter(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        *alias_columns(predicted="int(score >= 0.5)"),
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeated 400-byte substrings, and hash the remaining bytes."""
    return dedup_substrings(read(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        covered_length(col("spans")).alias("n_removed"),
        *alias_columns(n_spans="bigint(size(spans))", kept_sha256="sha2(kept, 256)"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without later duplicates of line runs, plus removal counts."""
    return dedup_lines(read(spark, data_dir)).select(
        "doc_id",
        "text",
        "n_lines",
        covered_length(col("runs")).alias("n_removed_lines"),
        *alias_columns(n_runs="bigint(size(runs))"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    hex_fingerprint = alias_columns(
        fingerprint="lower(lpad(hex(fingerprint), 16, '0'))"
    )
    return group_near_duplicates(read(spark, data_dir)).select(
        "doc_id", *hex_fingerprint, "component_id"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a bigram model and an exact unigram model."""
    docs = read(spark, data_dir)
    held_out = in_fold(LANGUAGE_MODEL_FOLD)
    model = fit_language_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.smoothing.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a mixture 1.5 times the corpus size."""
    docs = read(spark, data_dir)
    return count_sampled_words(
        mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality, training without the held-out labels."""
    docs = read(spark, data_dir)
    held_out = in_fold(CLASSIFIER_FOLD)
    model = fit_quality(docs, read(spark, data_dir, "labels").filter(~held_out))
    return score_quality(docs, model).withColumn("held_out", held_out)


def quality_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repeat counts, and whether it passes the rules."""
    return apply_quality_rules(read(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a passage from a benchmark item, and from which."""
    return find_leaks(read(spark, data_dir), read(spark, data_dir, "benchmark"))
