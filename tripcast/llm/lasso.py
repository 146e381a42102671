"""L1-regularized logistic regression, which produces sparse weights."""

import numpy as np

from tripcast.llm.trees import prior_log_odds, sigmoid

_MAX_STEPS = 100
_SWEEPS_PER_STEP = 50
_TOLERANCE = 1e-6


def fit_lasso(
    features: np.ndarray, labels: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Fit the intercept and weights for boolean `features`, minimizing mean log loss plus `penalty` * sum(|weight|).

    Each Newton step solves its penalized quadratic approximation by coordinate descent (Friedman, Hastie and
    Tibshirani, 2010) and is halved until it lowers the objective. Duplicate rows are first merged into weighted rows.
    """
    if len(np.unique(labels)) < 2:
        return prior_log_odds(labels), np.zeros(features.shape[1])
    packed_rows = np.packbits(
        np.column_stack((np.ones(len(features), bool), features)), axis=1
    )
    unique_rows, group_ids = np.unique(packed_rows, axis=0, return_inverse=True)
    design_matrix = np.unpackbits(
        unique_rows, axis=1, count=features.shape[1] + 1
    ).astype(float)
    row_weights = np.bincount(group_ids) / len(labels)
    positive_weights = np.bincount(group_ids, labels) / len(labels)
    penalties = np.append(0.0, np.full(features.shape[1], penalty))

    def objective(weights: np.ndarray) -> float:
        margins = design_matrix @ weights
        return (
            row_weights @ np.logaddexp(0, margins)
            - positive_weights @ margins
            + penalties @ np.abs(weights)
        )

    weights = np.append(prior_log_odds(labels), np.zeros(features.shape[1]))
    for _ in range(_MAX_STEPS):
        probabilities = sigmoid(design_matrix @ weights)
        gradient = design_matrix.T @ (row_weights * probabilities - positive_weights)
        active_set = np.flatnonzero((weights != 0) | (np.abs(gradient) >= penalties))
        scaled = (
            design_matrix[:, active_set]
            * np.sqrt(
                row_weights * np.maximum(probabilities * (1 - probabilities), 1e-6)
            )[:, None]
        )
        step = np.zeros(len(weights))
        step[active_set] = (
            _coordinate_descent(
                scaled.T @ scaled,
                gradient[active_set],
                weights[active_set],
                penalties[active_set],
            )
            - weights[active_set]
        )
        previous_loss = objective(weights)
        while (
            objective(weights + step) > previous_loss
            and np.abs(step).max() > _TOLERANCE
        ):
            step /= 2
        weights = weights + step
        if previous_loss - objective(weights) < _TOLERANCE * previous_loss:
            break
    return float(weights[0]), weights[1:]


def _coordinate_descent(
    hessian: np.ndarray,
    gradient: np.ndarray,
    initial_weights: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    weights = initial_weights.copy()
    gradient = gradient.copy()
    for _ in range(_SWEEPS_PER_STEP):
        previous_weights = weights.copy()
        for j, row in enumerate(hessian):
            rho = weights[j] * row[j] - gradient[j]
            new_weight = np.sign(rho) * max(abs(rho) - penalties[j], 0) / row[j]
            if new_weight != weights[j]:
                gradient += row * (new_weight - weights[j])
                weights[j] = new_weight
        if np.abs(weights - previous_weights).max() < _TOLERANCE:
            break
    return weights
