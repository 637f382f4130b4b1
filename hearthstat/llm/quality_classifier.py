"""A document quality classifier co-trained on two feature views (Blum and Mitchell, 1998).

One logistic regression uses only content features (words and characters), and the other uses only
metadata (language, source, size and layout). In each round, each view's high-confidence predictions
on unlabelled documents become pseudo-labels for the other. The views are calibrated on held-out
ground-truth labels, and a final stacked regression combines them.
"""

from __future__ import annotations

import math
import operator
import zlib
from dataclasses import dataclass
from itertools import islice
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exp,
    expr,
    min_by,
    struct,
    xxhash64,
    zip_with,
)

from hearthstat.functions.expressions import (
    array_of,
    case_when,
    with_columns,
    literal,
    alias_columns,
)
from hearthstat.llm import documents
from hearthstat.llm.arrays import total
from hearthstat.llm.batches import as_bytes, chunked_udf
from hearthstat.llm.documents import DOC_KEYS, uniform
from hearthstat.llm.logistic import fit_logistic, compute_logits
from hearthstat.runtime import prepare_lookup, materialize, working_tables

# ASCII character classes. Two extra classes cover all other ASCII characters and non-ASCII bytes.
_CHAR_CLASSES = (
    ascii_lowercase,
    ascii_uppercase,
    digits,
    " \t\n\v\f\r",
    ".,;:'\"-",
    "!?",
)
_N_CHAR_CLASSES = len(_CHAR_CLASSES) + 2
_BYTE_TO_CHAR_CLASS = bytes(
    next(
        (i for i, chars in enumerate(_CHAR_CLASSES) if chr(byte) in chars),
        len(_CHAR_CLASSES) + byte // 128,
    )
    for byte in range(256)
)
_WORD_BUCKETS = 32
_LANGUAGE_BUCKETS = 16
_SOURCE_BUCKETS = 32
_FEATURE_DIMS = {
    "content": 4 + _N_CHAR_CLASSES**2 + _WORD_BUCKETS,
    "metadata": 7 + _LANGUAGE_BUCKETS + _SOURCE_BUCKETS,
}
_OTHER_VIEW = {"content": "metadata", "metadata": "content"}
_RIDGE = 0.02
_N_FOLDS = 3
_PSEUDO_LABEL_WEIGHT = 0.25
_FITTED_SCHEMA = "view string, fit array<double>, taught long, labels array<int>, logits array<double>"


@dataclass(frozen=True)
class QualityModel:
    """The intercept and coefficients of each calibrated view and of the model that combines them.

    `exchanged` holds the number of pseudo-labels that each view received in each round.
    """

    views: dict[str, np.ndarray]
    combination: np.ndarray
    exchanged: list[dict[str, int]]


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    rounds: int = 3,
    confidence: float = 0.95,
    max_labelled: int = 20_000,
) -> QualityModel:
    """Co-train a model on `docs` (with `lang` and `source`) and the `quality` column of `labels`.

    Each view is fitted on at most `max_labelled` labelled documents, sampled by hash, and at most
    as many pseudo-labelled ones. Each round rescores the unlabelled documents and samples a growing
    number of pseudo-labels from those that reach `confidence`, preserving the class proportions.

    Null and conflicting labels are treated as missing. With no labels, every score is 0.5; with
    labels of only one class, every document is assigned that class.
    """
    with working_tables():
        doc_features = docs.select(
            *documents.key("lang", "source"),
            documents.doc_id(),
            _extract_view_features(),
        )
        doc_features = materialize(doc_features.select(*DOC_KEYS, "doc_id", "views.*"))
        valid_labels = materialize(documents.get_consistent_labels(labels, "quality"))
        sample = documents.sample_labelled(doc_features, valid_labels, max_labelled)
        labelled = materialize(_deduplicate_by(sample, ["doc_id"]))
        unlabelled = doc_features.join(valid_labels, "doc_id", "left_anti")
        class_counts = labelled.selectExpr(
            "count_if(label = 0)", "count_if(label = 1)"
        ).first()
        examples = labelled.unpivot(
            [*DOC_KEYS, "label"], list(_FEATURE_DIMS), "view", "features"
        )
        examples = with_columns(examples, real="true")
        fitted_views, pseudo_label_counts = _fit_views(examples, [0, 0]), []
        if not fitted_views:
            zero_coefs = {
                view: np.zeros(dim + 1) for view, dim in _FEATURE_DIMS.items()
            }
            return QualityModel(
                zero_coefs, np.zeros(len(zero_coefs) + 1), pseudo_label_counts
            )
        for round_number in range(1, rounds + 1):
            quotas = [count * round_number // rounds for count in class_counts]
            pseudo_labelled = _select_pseudo_labels(
                doc_features,
                unlabelled,
                _coefficients_by_view(fitted_views),
                confidence,
                quotas,
            )
            fitted_views = _fit_views(examples.unionByName(pseudo_labelled), quotas)
            pseudo_label_counts.append({row.view: row.taught for row in fitted_views})
    logits = np.column_stack([row.logits for row in fitted_views])
    stacking_coefs = fit_logistic(logits, np.array(fitted_views[0].labels), 1.0)
    return QualityModel(
        _coefficients_by_view(fitted_views), stacking_coefs, pseudo_label_counts
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return each document's `doc_id`, quality probability `score`, `kept` flag and view scores.

    A null text is scored as empty, and a null language or source is treated as its own category.
    """
    view_scores = {f"{view}_score": f"1 / (1 + exp(-{view}))" for view in model.views}
    scored = _with_scores(
        docs.select(documents.doc_id(), _extract_view_features()), model
    )
    return scored.select(
        "doc_id", "score", *alias_columns(kept=col("score") >= threshold, **view_scores)
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter to rows scoring at least `threshold`, preserving all columns. Requires no shuffle."""
    scored = _with_scores(
        docs.select(struct("*").alias("row"), _extract_view_features()), model
    )
    return scored.filter(col("score") >= threshold).select("row.*")


def _with_scores(df: DataFrame, model: QualityModel) -> DataFrame:
    logits = {
        view: _logit(col("views")[view], coefs) for view, coefs in model.views.items()
    }
    combined_logit = _logit(array(*model.views), model.combination)
    return with_columns(
        with_columns(df, **logits), score=1 / (1 + exp(-combined_logit))
    )


def _logit(features: Column, coefs: np.ndarray) -> Column:
    weights = expr(array_of(map(literal, coefs[1:].tolist())))
    return total(
        zip_with(features, weights, lambda value, weight: value * weight)
    ) + float(coefs[0])


def _deduplicate_by(df: DataFrame, keys: list[str]) -> DataFrame:
    first_row = min_by(struct(*df.columns), struct(*DOC_KEYS)).alias("row")
    return df.groupBy(*keys).agg(first_row).select("row.*")


def _select_pseudo_labels(
    doc_features: DataFrame,
    unlabelled: DataFrame,
    view_coefs: dict[str, np.ndarray],
    confidence: float,
    quotas: list[int],
) -> DataFrame:
    """Sample pseudo-labels for each `view` from the other view's high-confidence predictions.

    Each class is slightly oversampled relative to its quota.
    """
    scored = with_columns(
        unlabelled,
        **{view: _logit(col(view), coefs) for view, coefs in view_coefs.items()},
    )
    predictions = scored.unpivot(DOC_KEYS, list(view_coefs), "teacher", "logit")
    confident = predictions.filter(
        F.abs("logit") >= math.log(confidence / (1 - confidence))
    )
    confident = materialize(
        confident.select(
            *DOC_KEYS, "teacher", *alias_columns(label="int(logit > 0)")
        ).distinct()
    )
    counts = confident.groupBy("teacher", "label").count().collect()
    fractions = {
        f"{teacher}{label}": literal(1.1 * quotas[label] / n)
        for teacher, label, n in counts
    }
    sampled = confident.filter(
        uniform(*DOC_KEYS) < expr(case_when("concat(teacher, label)", fractions, "0"))
    )
    student_views = {teacher: literal(view) for teacher, view in _OTHER_VIEW.items()}
    student_cols = alias_columns(
        view=case_when("teacher", student_views),
        features=case_when("teacher", _OTHER_VIEW),
    )
    examples = doc_features.join(prepare_lookup(sampled), DOC_KEYS).select(
        *DOC_KEYS, "label", *student_cols
    )
    return with_columns(_deduplicate_by(examples, [*DOC_KEYS, "view"]), real="false")


def _fit_views(examples: DataFrame, quotas: list[int]) -> list[Row]:
    """Fit each view on its bounded sample in one task, without collecting features to the driver."""
    by_view = examples.groupBy("view")
    return sorted(
        by_view.applyInArrow(
            lambda table: _fit_view(table, quotas), _FITTED_SCHEMA
        ).collect()
    )


def _coefficients_by_view(fitted_views: list[Row]) -> dict[str, np.ndarray]:
    return {row.view: np.array(row.fit) for row in fitted_views}


def _fit_view(examples: pa.Table, quotas: list[int]) -> pa.Table:
    """Return a view's calibrated coefficients, ground-truth labels and their out-of-fold logits."""
    # Sort so that training is deterministic and both views return labels in the same order.
    examples = examples.sort_by([(name, "ascending") for name in ("version", "doc")])
    labels, is_ground_truth = examples["label"].to_numpy(), examples["real"].to_numpy()
    pseudo_indices = [
        np.flatnonzero(~is_ground_truth & (labels == label))[:quota]
        for label, quota in enumerate(quotas)
    ]
    train_indices = np.concatenate([np.flatnonzero(is_ground_truth), *pseudo_indices])
    x = (
        examples["features"]
        .take(train_indices)
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(train_indices), -1)
    )
    labels, is_ground_truth = labels[train_indices], is_ground_truth[train_indices]
    coefs, logits = _fit_calibrated(x, labels, is_ground_truth)
    result = dict(
        fit=[coefs],
        taught=[sum(map(len, pseudo_indices))],
        labels=[labels[is_ground_truth]],
        logits=[logits],
    )
    return pa.table({"view": examples["view"][:1], **result})


def _fit_calibrated(
    x: np.ndarray, labels: np.ndarray, is_ground_truth: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    sample_weights = np.where(is_ground_truth, 1.0, _PSEUDO_LABEL_WEIGHT)
    # Stratify by assigning folds round-robin within each class, so a rare class is spread evenly.
    folds = np.where(
        is_ground_truth, np.argsort(np.argsort(labels, kind="stable")) % _N_FOLDS, -1
    )
    logits = np.zeros(len(x))
    coefs = 0.0
    mean_coefs = np.zeros(x.shape[1] + 1)
    for fold in range(_N_FOLDS):
        held_out = folds == fold
        coefs = fit_logistic(x, labels, _RIDGE, sample_weights * ~held_out, guess=coefs)
        logits[held_out] = compute_logits(x, coefs)[held_out]
        mean_coefs += coefs / _N_FOLDS
    shift, scale = fit_logistic(
        logits[is_ground_truth, None], labels[is_ground_truth], 1.0
    )
    calibrated_coefs = np.append(shift + scale * mean_coefs[0], scale * mean_coefs[1:])
    return calibrated_coefs, shift + scale * logits[is_ground_truth]


def _extract_view_features() -> Column:
    def extract_features(
        texts: pa.Array, languages: pa.Array, sources: pa.Array
    ) -> list[tuple]:
        rows = zip(
            as_bytes(texts), languages.to_pylist(), sources.to_pylist(), strict=True
        )
        return [
            (
                _extract_content_features(text),
                _extract_metadata_features(text, lang, source),
            )
            for text, lang, source in rows
        ]

    features_udf = chunked_udf(
        extract_features, "struct<content: array<float>, metadata: array<float>>"
    )
    hashed_cols = (xxhash64(col(name).cast("string")) for name in ("lang", "source"))
    return features_udf(documents.text(), *hashed_cols).alias("views")


def _extract_content_features(text: bytes) -> np.ndarray:
    """Extract word diversity, word length, character-class bigram and hashed word features.

    Bigram and word features are the square roots of their relative frequencies.
    """
    words = text.split()
    n_words = max(len(words), 1)
    hashes = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
    char_classes = np.frombuffer(text.translate(_BYTE_TO_CHAR_CLASS), np.uint8)
    bigram_counts = np.bincount(
        char_classes[:-1] * _N_CHAR_CLASSES + char_classes[1:],
        minlength=_N_CHAR_CLASSES**2,
    )
    n_distinct = len(set(words))
    word_stats = [
        n_distinct / n_words,
        math.log(n_distinct + 2) / math.log(n_words + 2),
        sum(map(operator.eq, words, islice(words, 1, None))) / n_words,
        math.log1p(len(text) / n_words) / 2,
    ]
    word_counts = np.bincount(hashes % _WORD_BUCKETS, minlength=_WORD_BUCKETS)
    sqrt_frequencies = [
        np.sqrt(bigram_counts / max(len(text), 1)),
        np.sqrt(word_counts / n_words),
    ]
    return np.concatenate([word_stats, *sqrt_frequencies], dtype=np.float32)


def _extract_metadata_features(
    text: bytes, language_hash: int, source_hash: int
) -> np.ndarray:
    """Extract raw and compressed size, line layout, and hashed language and source features."""
    lines = text.split(b"\n")
    features = np.zeros(_FEATURE_DIMS["metadata"], np.float32)
    features[:7] = [
        math.log1p(len(text)) / 4,
        math.log1p(len(zlib.compress(text, 1))) / 4,
        math.log(len(lines)) / 4,
        math.log1p(max(map(len, lines))) / 4,
        math.log1p(min(map(len, lines))) / 4,
        len(set(lines)) / len(lines),
        math.log1p(text.count(b". ") / len(lines)) / 2,
    ]
    # Scale down the indicators so regularization stops a few labels from rejecting a whole source.
    features[7 + language_hash % _LANGUAGE_BUCKETS] = features[
        -1 - source_hash % _SOURCE_BUCKETS
    ] = 0.1
    return features
