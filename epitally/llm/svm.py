"""A linear support vector machine on dense features, with probability calibration."""

from __future__ import annotations

import numpy as np

_CURVE_PENALTY = 1e-4


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using ``tanh`` to avoid overflow."""
    return (1 + np.tanh(values / 2)) / 2


def fit_svm(features: np.ndarray, labels: np.ndarray, cost: float) -> np.ndarray:
    """Minimise ``|w|² / 2 + cost * Σ max(0, 1 - y w·x)²`` by Newton steps with backtracking."""

    def objective(weights: np.ndarray) -> float:
        slack = np.maximum(1 - labels * (features @ weights), 0)
        return weights @ weights / 2 + cost * float(slack @ slack)

    weights = np.zeros(features.shape[1], np.float32)
    while True:
        is_support = labels * (features @ weights) < 1
        support_vectors = features[is_support]
        hessian = (
            np.eye(len(weights)) / (2 * cost) + support_vectors.T @ support_vectors
        )
        step = (
            np.linalg.solve(hessian, support_vectors.T @ labels[is_support]).astype(
                np.float32
            )
            - weights
        )
        best = min((weights + step / 2**i for i in range(8)), key=objective)
        if objective(best) > (1 - 1e-4) * objective(weights):
            return weights
        weights = best


def fit_platt(margins: np.ndarray, is_positive: np.ndarray) -> np.ndarray:
    """Fit Platt scaling coefficients with label smoothing and balanced class weights."""
    class_sizes = np.where(is_positive, is_positive.sum(), (~is_positive).sum())
    targets = np.where(is_positive, class_sizes.min() + 1, 1) / (class_sizes.min() + 2)
    coef = np.zeros(margins.shape[1])

    def loss(coef: np.ndarray) -> float:
        losses = np.logaddexp(0, margins @ coef) - targets * (margins @ coef)
        return float(losses @ (1 / class_sizes) + _CURVE_PENALTY * coef @ coef / 2)

    while True:
        scores = sigmoid(margins @ coef)
        hessian = (margins.T * (scores * (1 - scores) / class_sizes)) @ margins
        neg_gradient = (
            margins.T @ ((targets - scores) / class_sizes) - _CURVE_PENALTY * coef
        )
        step = np.linalg.solve(
            hessian + _CURVE_PENALTY * np.eye(len(coef)), neg_gradient
        )
        best = min((coef + step / 2**i for i in range(8)), key=loss)
        if loss(best) > loss(coef) - 1e-9:
            return coef
        coef = best
