"""Logistic regression on an in-memory matrix of bounded size."""

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_logistic(
    signed_features: np.ndarray, ridge: float, max_iter: int = 50
) -> np.ndarray:
    """Return the weights that minimise ``sum(log(1 + exp(-row @ w))) + ridge * |w|^2 / 2``.

    Each row is a feature vector multiplied by its label (+1 or -1). Uses Newton's method with a
    backtracking line search that halves the step until the loss does not increase.
    """

    def compute_loss(w: np.ndarray) -> float:
        return np.logaddexp(0, -signed_features @ w).sum() + ridge * (w @ w) / 2

    weights = np.zeros(signed_features.shape[1])
    for _ in range(max_iter):
        residuals = sigmoid(-signed_features @ weights)
        hessian = (signed_features.T * (residuals * (1 - residuals))) @ signed_features
        neg_gradient = residuals @ signed_features - ridge * weights
        step = np.linalg.solve(hessian + ridge * np.eye(len(weights)), neg_gradient)
        if neg_gradient @ step < 1e-9:
            break
        current_loss = compute_loss(weights)
        while compute_loss(weights + step) > current_loss:
            step /= 2
        weights += step
    return weights
