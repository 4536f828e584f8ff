"""Small NumPy solvers that run inside tasks, on one region's days at a time.

A solver that runs out of iterations raises ``ArithmeticError`` and never returns a half-made fit.
"""

from __future__ import annotations

import numpy as np

MAX_ITERATIONS = 5000
TOLERANCE = 1e-6


def huber_losses(residuals: np.ndarray, threshold: float) -> np.ndarray:
    """Quadratic up to ``threshold`` and linear beyond it, so that wild values pull less."""
    size = np.abs(residuals)
    return np.where(size <= threshold, size**2 / 2, threshold * (size - threshold / 2))


def fit_huber(inputs: np.ndarray, targets: np.ndarray, threshold: float) -> np.ndarray:
    """Coefficients of least Huber loss, by reweighted least squares. Inputs may be collinear.

    The weighted residuals are orthogonal to the inputs, so scaled to the threshold they solve the
    dual problem's constraints and bound the least loss from below. The search ends at that bound.
    """
    weights = np.ones(len(targets))
    negligible = len(targets) * (threshold * TOLERANCE) ** 2
    for _ in range(MAX_ITERATIONS):
        root = np.sqrt(weights)
        coefficients = np.linalg.lstsq(inputs * root[:, None], targets * root)[0]
        residuals = targets - inputs @ coefficients
        dual = weights * residuals
        dual *= threshold / max(threshold, np.abs(dual).max())
        loss = huber_losses(residuals, threshold).sum()
        if loss - dual @ (residuals - dual / 2) <= TOLERANCE * (loss + negligible):
            return coefficients
        weights = threshold / np.maximum(np.abs(residuals), threshold)
    raise ArithmeticError(
        f"The Huber fit didn't converge in {MAX_ITERATIONS} iterations."
    )


def fit_logistic(
    inputs: np.ndarray, outcomes: np.ndarray, ridge: float = 1.0
) -> np.ndarray:
    """Logistic regression by Newton's method. The ridge keeps separable classes finite."""

    def loss(candidate: np.ndarray) -> float:
        scores = inputs @ candidate
        penalty = ridge * candidate @ candidate / 2
        return (np.logaddexp(0, scores) - outcomes * scores).sum() + penalty

    coefficients = np.zeros(inputs.shape[1])
    for _ in range(MAX_ITERATIONS):
        chance = (1 + np.tanh(inputs @ coefficients / 2)) / 2
        gradient = inputs.T @ (chance - outcomes) + ridge * coefficients
        curvature = (inputs.T * (chance * (1 - chance))) @ inputs
        step = np.linalg.solve(curvature + ridge * np.eye(len(gradient)), gradient)
        while loss(coefficients - step) > loss(coefficients):
            step /= 2
        coefficients = coefficients - step
        if np.abs(step).max() <= TOLERANCE:
            return coefficients
    raise ArithmeticError(
        f"The logistic fit didn't converge in {MAX_ITERATIONS} iterations."
    )
