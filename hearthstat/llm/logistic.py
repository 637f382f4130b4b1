"""Logistic regression solvers for a bounded sample of labelled rows."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MAX_ITERATIONS = 100
_TOLERANCE = 1e-2
_ROW_BATCH_SIZE = 1024
# A small L2 penalty keeps the coefficients finite for a single-class or empty sample.
_MIN_RIDGE = 1e-2


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return 0.5 * (1 + np.tanh(logits / 2))


def compute_logits(x: np.ndarray, coefs: np.ndarray) -> np.ndarray:
    """Compute the logit of each row without making a double-precision copy of `x`."""
    return coefs[0] + np.einsum("ij,j->i", x, coefs[1:])


def fit_logistic(
    x: np.ndarray,
    labels: np.ndarray,
    ridge: float,
    sample_weights: np.ndarray | float = 1.0,
    offsets: np.ndarray | float = 0.0,
    guess: np.ndarray | float = 0.0,
) -> np.ndarray:
    """Fit an L2-regularized logistic regression and return its coefficients, intercept first.

    Uses Newton's method with step halving, starting from `guess`.
    """
    penalty = np.append(_MIN_RIDGE, np.full(x.shape[1], ridge))

    def compute_loss(params: np.ndarray) -> float:
        logits = compute_logits(x, params) + offsets
        return (
            np.sum(sample_weights * (np.logaddexp(0, logits) - labels * logits))
            + penalty @ params**2 / 2
        )

    coefs = np.zeros(len(penalty)) + guess
    for _ in range(_MAX_ITERATIONS):
        p = sigmoid(compute_logits(x, coefs) + offsets)
        residuals = sample_weights * (p - labels)
        sqrt_weights = np.sqrt(sample_weights * p * (1 - p))
        gradient = penalty * coefs
        hessian = np.diag(penalty)
        for start in range(0, len(x), _ROW_BATCH_SIZE):
            rows = slice(start, start + _ROW_BATCH_SIZE)
            batch = np.column_stack([np.ones(len(x[rows])), x[rows]])
            gradient += residuals[rows] @ batch
            batch *= sqrt_weights[rows, None]
            hessian += batch.T @ batch
        step = np.linalg.solve(hessian, gradient)
        prev_loss = compute_loss(coefs)
        while compute_loss(coefs - step) > prev_loss:
            step /= 2
        coefs -= step
        if np.abs(step).max() < _TOLERANCE:
            break
    return coefs


def fit_sparse_logistic(
    dense: np.ndarray,
    present: pa.Array,
    n_features: int,
    labels: np.ndarray,
    sparsity: float,
    gaps: Sequence[tuple[Sequence[int], Sequence[int], float]],
) -> tuple[list[float], np.ndarray]:
    """Fit an intercept, coefficients for `dense`, and non-negative weights for binary features.

    `present` lists each row's active binary features. Their weights have an L1 penalty and are
    fitted by coordinate descent. Each entry of `gaps` holds two feature lists and a factor; the
    squared difference between the lists' total weights, times that factor, is added to the loss.
    """
    row_indices = pc.list_parent_indices(present).to_numpy()
    features = present.flatten().to_numpy()
    end_offsets = np.cumsum(np.bincount(features, minlength=n_features))
    rows_by_feature = np.split(
        row_indices[np.argsort(features, kind="stable")], end_offsets
    )[:-1]
    coupled_features = sorted(
        {feature for left, right, _ in gaps for feature in (*left, *right)}
    )
    coupling = np.zeros((len(coupled_features), len(coupled_features)))
    for left, right, factor in gaps:
        indices = np.searchsorted(coupled_features, [*left, *right])
        signs = np.repeat([1, -1], [len(left), len(right)])
        coupling[np.ix_(indices, indices)] += 2 * factor * np.outer(signs, signs)
    coupling_index = {feature: i for i, feature in enumerate(coupled_features)}

    weights = np.zeros(n_features)
    sparse_logits = np.zeros(len(labels))
    for _ in range(_MAX_ITERATIONS):
        dense_coefs = fit_logistic(dense, labels, 1.0, offsets=sparse_logits)
        dense_logits = compute_logits(dense, dense_coefs)
        prev_weights = weights.copy()
        for feature, rows in enumerate(rows_by_feature):
            p = sigmoid(dense_logits[rows] + sparse_logits[rows])
            gradient = (
                (p - labels[rows]).sum() + sparsity + _MIN_RIDGE * weights[feature]
            )
            curvature = p @ (1 - p) + _MIN_RIDGE
            if feature in coupling_index:
                gradient += (
                    coupling[coupling_index[feature]] @ weights[coupled_features]
                )
                curvature += coupling[coupling_index[feature], coupling_index[feature]]
            if step := max(min(-gradient / curvature, 1.0), -1.0, -weights[feature]):
                weights[feature] += step
                sparse_logits[rows] += step
        if np.abs(weights - prev_weights).max(initial=0) < _TOLERANCE:
            break
    return dense_coefs.tolist(), weights
