"""A toxicity classifier with a counterfactual fairness penalty on identity terms.

In labelled data, identity terms appear mostly in abusive text, so a naive classifier flags neutral
sentences that mention them. Here each labelled sentence with an identity term is paired with copies
that substitute other terms, and the squared difference between their logits is added to the loss
(counterfactual logit pairing; Garg et al., 2019).

The model is a sparse logistic regression on binary word and word-prefix features. Its weights are
non-negative, so adding harmless words cannot offset an insult.
"""

from __future__ import annotations

import random
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    explode,
    expr,
    lower,
    octet_length,
    split,
    struct,
)

from hearthstat.functions.expressions import literal, alias_columns
from hearthstat.llm import documents
from hearthstat.llm.batches import (
    chunked_udf,
    expand_ranges,
    group_values_by_row,
    map_chunks,
    find_run_starts,
    split_words,
)
from hearthstat.llm.logistic import fit_sparse_logistic, sigmoid
from hearthstat.runtime import materialize, working_tables

# Terms for sexual orientation, gender, religion, origin, age and disability.
IDENTITY_TERMS = tuple("""gay lesbian bisexual queer straight homosexual heterosexual
    transgender trans nonbinary male female man woman men women
    christian catholic protestant muslim jewish hindu buddhist sikh atheist
    black white asian african european hispanic latino arab indigenous immigrant
    elderly young deaf blind disabled""".split())

_PREFIX_LENGTHS = (4, 5, 6, 7)
_NON_WORD_PATTERN = r"[^\p{L}\p{M}\p{N}]+"
_SENTENCE_BREAK_PATTERN = r"(?<=[.!?])\s+|\n"
_SWAPS_PER_TERM = 4
_MIN_Z_SCORE = 2.5


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted weights for word and word-prefix features. Prefix features end in a hyphen."""

    weights: dict[str, float]
    intercept: float
    per_log_length: float

    def score(self, text: Column) -> Column:
        """Return the probability that `text` is toxic. The text must not be null."""
        return chunked_udf(self._probabilities, "double")(text)

    def _probabilities(self, texts: pa.Array) -> np.ndarray:
        rows, features, _ = _extract_features(
            texts, pa.array(self.weights, pa.string())
        )
        weights = np.array(list(self.weights.values()))
        weight_sums = np.bincount(rows, weights[features], len(texts))
        log_length = _log_length(pc.binary_length(texts).to_numpy())
        return sigmoid(self.intercept + self.per_log_length * log_length + weight_sums)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    identity_terms: Sequence[str] = IDENTITY_TERMS,
    pairing: float = 1.0,
    l1_penalty: float = 0.3,
    max_labelled: int = 100_000,
    max_features: int = 4_000,
) -> ToxicityModel:
    """Fit a toxicity model on the documents labelled in the `toxic` column of `labels`.

    Training uses at most `max_labelled` documents, sampled by hash, and the `max_features` features
    most associated with toxicity; only that sparse matrix is collected to the driver. `pairing`
    weights a swapped term's squared logit difference relative to a document's loss. Null and
    conflicting labels are ignored. With no usable labels, every score is 0.5.
    """
    texts = docs.select(documents.doc_id(), documents.text())
    with working_tables():
        valid_labels = materialize(documents.get_consistent_labels(labels, "toxic"))
        sample = documents.sample_labelled(texts, valid_labels, max_labelled)
        vocabulary = _top_toxic_features(sample, max_features)
        encode_udf = chunked_udf(
            partial(_extract_feature_lists, vocabulary=vocabulary), "array<int>"
        )
        encoded = sample.select(
            "doc_id", "label", octet_length("text"), encode_udf("text")
        )
        encoded = encoded.toDF("doc_id", "label", "bytes", "features")
        deduplicated = encoded.groupBy("doc_id").agg(
            F.max(struct(*encoded.columns)).alias("row")
        )
        examples = deduplicated.select("row.*").toArrow().sort_by("doc_id")
        feature_diffs = _counterfactual_feature_diffs(
            sample, identity_terms if pairing else (), vocabulary
        )
    (intercept, per_log_length), weights = fit_sparse_logistic(
        dense=_log_length(examples["bytes"].to_numpy())[:, None],
        present=examples["features"].combine_chunks(),
        n_features=len(vocabulary),
        labels=examples["label"].to_numpy(),
        sparsity=l1_penalty,
        gaps=[
            (removed, added, pairing * count / _SWAPS_PER_TERM)
            for removed, added, count in feature_diffs
        ],
    )
    feature_weights = zip(vocabulary.to_pylist(), weights.tolist(), strict=True)
    return ToxicityModel(
        {name: weight for name, weight in feature_weights if weight},
        intercept,
        per_log_length,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each document's `doc_id` and full-text `score`. Null text is treated as empty."""
    return docs.select(documents.doc_id(), model.score(documents.text()).alias("score"))


def _log_length(n_bytes: np.ndarray) -> np.ndarray:
    """Compute the only dense feature, which controls for chance feature matches in long texts."""
    return np.log1p(n_bytes / 4000)


def _extract_features(
    texts: pa.Array, vocabulary: pa.Array | None = None
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return sorted, distinct (row, feature) pairs and the vocabulary, inferred if not given."""
    tokens = split_words(texts)
    parts = pc.split_pattern_regex(pc.utf8_lower(tokens.vocabulary), _NON_WORD_PATTERN)
    words = parts.flatten().cast(pa.string())
    parent_indices = pc.list_parent_indices(parts).to_numpy()
    lengths = pc.utf8_length(words).to_numpy()
    names = [words.filter(lengths > 0)]
    token_ids = [parent_indices[lengths > 0]]
    for size in _PREFIX_LENGTHS:
        prefixes = pc.utf8_slice_codeunits(words.filter(lengths >= size), 0, size)
        names.append(pc.binary_join_element_wise(prefixes, "-", ""))
        token_ids.append(parent_indices[lengths >= size])
    names = pa.concat_arrays(names)
    vocabulary = names.unique() if vocabulary is None else vocabulary
    feature_ids = pc.index_in(names, vocabulary).fill_null(-1).to_numpy()
    token_ids, feature_ids = _distinct_pairs(
        np.concatenate(token_ids)[feature_ids >= 0], feature_ids[feature_ids >= 0]
    )

    offsets = np.searchsorted(token_ids, np.arange(len(tokens.vocabulary) + 1))
    counts = np.diff(offsets)
    has_features = counts[tokens.codes] > 0
    rows, matched_tokens = _distinct_pairs(
        tokens.rows[has_features], tokens.codes[has_features]
    )
    pair_indices, entry_indices = expand_ranges(
        offsets[matched_tokens], counts[matched_tokens]
    )
    return *_distinct_pairs(rows[pair_indices], feature_ids[entry_indices]), vocabulary


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    packed = np.sort(left.astype(np.int64) << 32 | right)
    packed = packed[find_run_starts(packed)]
    return packed >> 32, packed & 0xFFFFFFFF


def _extract_feature_lists(texts: pa.Array, vocabulary: pa.Array) -> pa.Array:
    rows, features, _ = _extract_features(texts, vocabulary)
    return group_values_by_row(rows, features, len(texts))


def _top_toxic_features(sample: DataFrame, limit: int) -> pa.Array:
    """Select the top features by the z-score of their toxic document rate against the base rate."""

    def count_features(chunk: pa.RecordBatch) -> list:
        rows, features, names = _extract_features(chunk["text"])
        toxic_features = features[chunk["label"].to_numpy()[rows] == 1]
        return [
            names,
            *(
                np.bincount(ids, minlength=len(names))
                for ids in (toxic_features, features)
            ),
        ]

    base_rate = literal(sample.agg(avg("label")).first()[0] or 0.0)
    counts = map_chunks(
        sample.select("text", "label"),
        count_features,
        "name string, toxic long, n long",
    )
    totals = counts.groupBy("name").agg(*alias_columns(toxic="sum(toxic)", n="sum(n)"))
    z_score = expr(
        f"try_divide(toxic - n * {base_rate}, sqrt(n * {base_rate} * (1 - {base_rate})))"
    )
    significant = totals.filter((col("toxic") > 1) & (z_score >= _MIN_Z_SCORE))
    top_features = significant.orderBy(z_score.desc(), "name").take(limit)
    return pa.array([row.name for row in top_features], pa.string())


def _counterfactual_feature_diffs(
    sample: DataFrame, terms: Sequence[str], vocabulary: pa.Array
) -> list[tuple[list[int], list[int], int]]:
    """Return the features removed and added by swapping identity terms, with a count per diff.

    The rest of the sentence cancels out, so the result grows with the number of terms, not texts.
    """
    terms = sorted({term.lower() for term in terms})
    if len(terms) < 2:
        return []
    term_pattern = re.compile(rf"\b(?:{'|'.join(map(re.escape, terms))})\b")

    def compute_swap_diffs(chunk: pa.RecordBatch) -> list:
        variants = []
        for sentence in chunk["text"].to_pylist():
            rng = random.Random(sentence)
            for term in sorted(set(term_pattern.findall(sentence))):
                segments = re.split(rf"\b{re.escape(term)}\b", sentence)
                replacements = rng.choices(
                    [other for other in terms if other != term], k=_SWAPS_PER_TERM
                )
                variants += [
                    text
                    for replacement in replacements
                    for text in (sentence, replacement.join(segments))
                ]
        feature_sets = map(
            set,
            _extract_feature_lists(
                pa.array(variants, pa.string()), vocabulary
            ).to_pylist(),
        )
        pairs = list(zip(feature_sets, feature_sets, strict=True))
        return [[sorted(a - b) for a, b in pairs], [sorted(b - a) for a, b in pairs]]

    sentences = sample.select(
        explode(split(lower("text"), _SENTENCE_BREAK_PATTERN)).alias("text")
    )
    diffs = map_chunks(
        sentences, compute_swap_diffs, "lost array<int>, gained array<int>"
    )
    diff_counts = (
        diffs.filter("size(lost) + size(gained) > 0").groupBy("lost", "gained").count()
    )
    return sorted(map(tuple, diff_counts.collect()))
