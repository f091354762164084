"""Naive Bayes SVM (NBSVM; Wang and Manning, 2012) over sparse binary features."""

from dataclasses import dataclass

import numpy as np

from marketmart.llm.ragged import lengths_to_offsets, segment_sum

COST = 10.0
GRADIENT_TOLERANCE = 0.05
MAX_PASSES = 10_000


@dataclass(frozen=True)
class Hyperplane:
    """Linear model over features scaled by ``ratios``, L2-normalised so long texts don't dominate."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        values = self.ratios[features]
        norms = np.sqrt(segment_sum(values**2, offsets))
        dot_products = segment_sum(values * self.weights[features], offsets)
        return dot_products / np.where(norms > 0, norms, 1) + self.bias


def log_count_ratios(
    rows: list[np.ndarray], labels: np.ndarray, n_features: int
) -> np.ndarray:
    """Return each feature's smoothed positive-to-negative log-count ratio, or zero if unseen."""
    counts = np.ones((2, n_features))
    for features, label in zip(rows, labels):
        counts[int(label > 0), features] += 1
    probs = counts / counts.sum(axis=1, keepdims=True)
    return np.where(counts.sum(axis=0) > 2, np.log(probs[1] / probs[0]), 0).astype(
        np.float32
    )


def fit_hyperplane(
    rows: list[np.ndarray], labels: np.ndarray, n_features: int, cost: float = COST
) -> Hyperplane:
    """Minimise the hinge loss by dual coordinate descent (Hsieh et al., 2008), to convergence.

    ``labels`` are +1 or -1. Shrinking removes rows whose dual variable is at a bound from the
    active set, but the final pass checks all rows.
    """
    ratios = log_count_ratios(rows, labels, n_features)
    vectors = [
        ratios[features] / (np.linalg.norm(ratios[features]) or 1) for features in rows
    ]
    weights = np.zeros(n_features, np.float32)
    bias = 0.0
    duals = [0.0] * len(rows)
    rng = np.random.default_rng(0)
    active = range(len(rows))
    for _ in range(MAX_PASSES):
        max_gradient, next_active = 0.0, []
        for row in rng.permutation(active).tolist():
            features, vector, label, dual = (
                rows[row],
                vectors[row],
                float(labels[row]),
                duals[row],
            )
            gradient = label * (float(weights[features] @ vector) + bias) - 1
            if dual == (0 if gradient > 0 else cost):
                continue
            next_active.append(row)
            max_gradient = max(max_gradient, abs(gradient))
            duals[row] = min(
                max(dual - gradient / (float(vector @ vector) + 1), 0), cost
            )
            step = label * (duals[row] - dual)
            weights[features] += step * vector
            bias += step
        if max_gradient <= GRADIENT_TOLERANCE and len(active) == len(rows):
            return Hyperplane(ratios, weights, bias)
        active = next_active if max_gradient > GRADIENT_TOLERANCE else range(len(rows))
    raise RuntimeError(
        f"dual coordinate descent did not converge in {MAX_PASSES} passes"
    )


def out_of_fold_margins(
    rows: list[np.ndarray],
    labels: np.ndarray,
    n_features: int,
    cost: float = COST,
    n_folds: int = 3,
) -> np.ndarray:
    """Return each row's out-of-fold margin. Duplicate rows share a fold to prevent leakage."""
    folds = np.array([features.sum() % n_folds for features in rows])
    margins = np.zeros(len(rows))
    for fold in np.unique(folds):
        train_indices = np.flatnonzero(folds != fold)
        model = fit_hyperplane(
            [rows[row] for row in train_indices],
            labels[train_indices],
            n_features,
            cost,
        )
        for row in np.flatnonzero(folds == fold):
            [margins[row]] = model.margins(
                rows[row], lengths_to_offsets([len(rows[row])])
            )
    return margins


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_sigmoid(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that calibrate margins into probabilities (Platt, 1999).

    A weak prior centred on slope 2 keeps the fit well defined for few rows or a single class.
    """
    inputs = np.column_stack([margins, np.ones(len(margins))])
    prior = np.array([2.0, 0.0])
    # This Hessian bound guarantees that each step lowers the loss (Böhning and Lindsay, 1988).
    inv_hessian_bound = np.linalg.inv(inputs.T @ inputs / 4 + np.eye(2))
    params, step = prior, np.ones(2)
    while np.abs(step).max() > 1e-6:
        step = inv_hessian_bound @ (
            inputs.T @ (sigmoid(inputs @ params) - (labels > 0)) + params - prior
        )
        params = params - step
    return float(params[0]), float(params[1])
