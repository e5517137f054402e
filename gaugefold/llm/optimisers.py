"""Adam and L-BFGS optimisers for small models trained in NumPy."""

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np

_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99
_LBFGS_HISTORY_SIZE = 20


def adam(
    weights: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    steps: int,
    learning_rate: float,
) -> None:
    """Update ``weights`` in place with Adam (Kingma and Ba, 2015).

    The learning rate decays linearly towards zero over the second half of the steps.
    """
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in weights] for _ in range(2)
    )
    for step in range(1, steps + 1):
        step_size = (
            learning_rate
            * min(1, 2 * (steps + 1 - step) / steps)
            / (1 - _MEAN_DECAY**step)
        )
        for weight, gradient, first_moment, second_moment in zip(
            weights, gradient_fn(), first_moments, second_moments
        ):
            first_moment += (1 - _MEAN_DECAY) * (gradient - first_moment)
            second_moment += (1 - _SQUARE_DECAY) * (gradient * gradient - second_moment)
            weight -= (
                step_size
                * first_moment
                / (np.sqrt(second_moment / (1 - _SQUARE_DECAY**step)) + 1e-8)
            )


def lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    max_steps: int,
) -> np.ndarray:
    """Minimise a strictly convex function with L-BFGS (Nocedal, 1980). ``objective`` returns its value and gradient."""
    x, (value, gradient), history = x0, objective(x0), deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_steps):
        if np.linalg.norm(gradient) < 1e-3:
            break
        direction, alphas = gradient.copy(), []
        for delta_x, delta_grad in reversed(history):
            alphas.append(delta_x @ direction / (delta_x @ delta_grad))
            direction -= alphas[-1] * delta_grad
        delta_x, delta_grad = (
            history[-1] if history else (gradient / np.linalg.norm(gradient), gradient)
        )
        direction *= delta_x @ delta_grad / (delta_grad @ delta_grad)
        for (delta_x, delta_grad), alpha in zip(history, reversed(alphas)):
            direction += (
                alpha - delta_grad @ direction / (delta_x @ delta_grad)
            ) * delta_x
        while (trial := objective(x - direction))[
            0
        ] > value - 1e-4 * gradient @ direction:
            direction /= 2
        history.append((-direction, trial[1] - gradient))
        x, (value, gradient) = x - direction, trial
    return x
