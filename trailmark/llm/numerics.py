"""NumPy routines for fitting small dense models after Spark has reduced a bounded sample to features."""

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]
Loss = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def logistic_loss(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the logistic loss and its derivative at each margin."""
    return np.logaddexp(0, -margins), -sigmoid(-margins)


def squared_hinge_loss(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the squared hinge loss and its derivative at each margin."""
    hinge = np.maximum(1 - margins, 0)
    return hinge**2, -2 * hinge


def minimize(
    objective: Objective, num_params: int, max_steps: int = 300, tolerance: float = 1e-7
) -> np.ndarray:
    """Minimize a smooth convex ``objective``, which returns its value and gradient, using L-BFGS from zero."""
    params = np.zeros(num_params)
    value, gradient = objective(params)
    history = deque(maxlen=12)
    for _ in range(max_steps):
        step = _lbfgs_direction(gradient, history)
        for _ in range(40):
            next_value, next_gradient = objective(params + step)
            if next_value <= value + 1e-4 * (gradient @ step):
                break
            step /= 2
        if step @ (next_gradient - gradient) > 0:
            history.append((step, next_gradient - gradient))
        improvement = value - next_value
        params = params + step
        value = next_value
        gradient = next_gradient
        if improvement <= tolerance * abs(value):
            break
    return params


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Compute the quasi-Newton direction from recent steps and gradient differences (two-loop recursion)."""
    if not history:
        return -gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction = (
            direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
        )
    return direction


def fit_linear(
    features: np.ndarray,
    signs: np.ndarray | float,
    loss: Loss,
    l2_penalty: float,
    sample_weights: np.ndarray | float = 1.0,
) -> np.ndarray:
    """Return the coefficients that minimize the weighted loss of the signed margins plus an L2 penalty."""

    def objective(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        losses, derivatives = loss(
            signs * (features @ coefficients.astype(features.dtype)).astype(float)
        )
        gradient = (sample_weights * signs * derivatives).astype(
            features.dtype
        ) @ features
        return (
            np.sum(sample_weights * losses)
            + l2_penalty * (coefficients @ coefficients) / 2,
            gradient + l2_penalty * coefficients,
        )

    return minimize(objective, features.shape[1])


def nystrom_basis(landmark_kernel: np.ndarray) -> np.ndarray:
    """Return the projection from landmark kernel values to features whose dot products approximate the kernel.

    This is the inverse square root of the landmark kernel matrix. Directions with near-zero eigenvalues
    are dropped, since duplicate landmarks make the matrix singular.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(landmark_kernel.astype(float))
    is_significant = eigenvalues > 1e-6 * eigenvalues[-1]
    return eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
