"""Cumulative-link ordinal regression: ``P(grade > k) = sigmoid(features @ weights - thresholds[k])``."""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# The L1 penalty is smoothed within this distance of 0, so that the loss is differentiable everywhere.
_ROUNDING = 0.01
_TOLERANCE = 1e-5
_MAX_STEPS = 1000
_LBFGS_HISTORY_SIZE = 10


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def fit_ordinal(
    features: SparseRows, num_features: int, grades: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the feature weights shared by all grades, and the ascending thresholds between grades 0, 1, 2 and so on.

    Maximises the log likelihood with elastic net regularisation of strength ``penalty`` on the weights. The thresholds
    are parameterised as the first threshold followed by the logs of the gaps, which keeps them ordered.
    """

    def unpack_thresholds(params: np.ndarray) -> np.ndarray:
        return np.cumsum([params[num_features], *np.exp(params[num_features + 1 :])])

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:num_features]
        cutpoints = np.array([-np.inf, *unpack_thresholds(params), np.inf])
        latent = np.bincount(
            features.rows, features.values * weights[features.columns], len(grades)
        )
        upper = cutpoints[grades + 1] - latent
        lower = cutpoints[grades] - latent
        # sigmoid(upper) - sigmoid(lower) = sigmoid(upper) * sigmoid(-lower) * gap_factor
        gap_factor = -np.expm1(-np.diff(cutpoints))[grades]
        smoothed_abs = np.hypot(weights, _ROUNDING)
        loss = np.sum(
            np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(gap_factor)
        )
        loss += penalty * np.sum(smoothed_abs - _ROUNDING + weights**2 / 2)

        grad_upper = sigmoid(upper) - 1 / gap_factor
        grad_lower = 1 / gap_factor - sigmoid(-lower)
        grad_weights = np.bincount(
            features.columns,
            features.values * -(grad_upper + grad_lower)[features.rows],
            num_features,
        )
        grad_cutpoints = np.bincount(
            grades + 1, grad_upper, len(cutpoints)
        ) + np.bincount(grades, grad_lower, len(cutpoints))
        grad_gaps = np.cumsum(grad_cutpoints[-2:0:-1])[::-1] * [
            1,
            *np.exp(params[num_features + 1 :]),
        ]
        return loss, np.concatenate(
            [grad_weights + penalty * (weights / smoothed_abs + weights), grad_gaps]
        )

    grade_cdf = np.cumsum(np.bincount(grades))[:-1] / len(grades)
    initial_thresholds = np.log(grade_cdf / (1 - grade_cdf))
    fitted_params = _minimise_lbfgs(
        loss_and_gradient,
        np.concatenate(
            [
                np.zeros(num_features),
                initial_thresholds[:1],
                np.log(np.diff(initial_thresholds)),
            ]
        ),
    )
    return fitted_params[:num_features], unpack_thresholds(fitted_params)


def _minimise_lbfgs(
    loss_and_gradient: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
) -> np.ndarray:
    """Minimise the loss using L-BFGS with a backtracking line search."""
    history: deque[tuple[np.ndarray, np.ndarray, float]] = deque(
        maxlen=_LBFGS_HISTORY_SIZE
    )
    loss, gradient = loss_and_gradient(params)
    for _ in range(_MAX_STEPS):
        direction, alphas = -gradient, []
        for param_delta, grad_delta, curvature in reversed(history):
            alphas.append(param_delta @ direction / curvature)
            direction = direction - alphas[-1] * grad_delta
        if history:
            direction = direction * history[-1][2] / (history[-1][1] @ history[-1][1])
        for (param_delta, grad_delta, curvature), alpha in zip(
            history, reversed(alphas)
        ):
            direction = (
                direction + (alpha - grad_delta @ direction / curvature) * param_delta
            )

        step = direction / max(1, np.abs(direction).max())
        while (trial := loss_and_gradient(params + step))[
            0
        ] > loss + 1e-4 * gradient @ step:
            step /= 2
        if (curvature := step @ (trial[1] - gradient)) > 0:
            history.append((step, trial[1] - gradient, curvature))
        improvement, params, (loss, gradient) = loss - trial[0], params + step, trial
        if improvement <= _TOLERANCE:
            break
    return params
