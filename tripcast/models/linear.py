"""L2-regularised softmax regression on one-hot features.

MLlib's logistic regression cannot express this objective: it never penalises the intercept, and it drops constant
features. Instead, the loss and gradient are aggregated across executors and minimised with L-BFGS on the driver.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tripcast.models.blocks import cached_blocks
from tripcast.models.forest import softmax
from tripcast.models.inference import with_probabilities
from tripcast.models.labels import encode_label, fit_labels
from tripcast.operators.features import fit_one_hot_layout
from tripcast.operators.layout import Layout
from tripcast.operators.vectors import FEATURES, to_coo_arrays, with_vector
from tripcast.schemas import CATEGORICAL_COLUMNS, LABEL
from tripcast.session import materialize
from tripcast.sources.versions import load_document, save_document

L2_PENALTY = 0.005
MAX_EVALUATIONS = 500

# The fit has converged once the weights are provably within this distance of the minimum.
TOLERANCE = 1e-3

_LBFGS_HISTORY_SIZE = 40


@dataclass(frozen=True)
class SoftmaxModel:
    """Softmax regression with `weights[class, feature]`: the layout's one-hot features, then the intercept."""

    weights: np.ndarray
    layout: Layout
    labels: list[str]
    passes: int
    converged: bool

    @classmethod
    def fit(cls, users_df: DataFrame, penalty: float = L2_PENALTY) -> Self:
        """Minimise the mean log loss plus `penalty` times the sum of squared weights, including the intercept.

        Users with the same categories and label are first aggregated into one weighted row.
        """
        counts_df = materialize(users_df.groupBy(*CATEGORICAL_COLUMNS, LABEL).count())
        layout, labels, (n_users,) = (
            fit_one_hot_layout(counts_df),
            fit_labels(counts_df),
            counts_df.agg(F.sum("count")).first(),
        )
        if not labels:
            raise ValueError("There are no labelled rows to learn from.")
        encoded_df = with_vector(counts_df, layout, CATEGORICAL_COLUMNS)
        train_df = encoded_df.select(
            FEATURES, encode_label(labels), col("count") / n_users
        )
        blocks = cached_blocks(
            train_df.toDF(FEATURES, "label", "share"), _batch_to_arrays
        )

        def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
            partials = blocks.map(partial(_loss_and_gradient, weights))
            loss, gradient = partials.treeReduce(
                lambda a, b: (a[0] + b[0], a[1] + b[1])
            )
            return (
                loss + penalty * np.vdot(weights, weights),
                gradient + 2 * penalty * weights,
            )

        try:
            # The objective is (2 * penalty)-strongly convex, so the gradient norm bounds the distance to the minimum.
            weights, n_evals = _minimise_lbfgs(
                objective,
                np.zeros((len(labels), len(layout) + 1)),
                2 * penalty * TOLERANCE,
            )
        finally:
            blocks.unpersist()
        return cls(
            weights, layout, labels, n_evals, converged=n_evals < MAX_EVALUATIONS
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the latest model saved at `path`."""
        document = load_document(spark, path)
        return cls(
            **document
            | {
                "weights": np.array(document["weights"]),
                "layout": Layout.from_records(document["layout"]),
            }
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the weights with their vocabulary and labels."""
        save_document(
            spark,
            path,
            vars(self)
            | {"weights": self.weights.tolist(), "layout": self.layout.to_records()},
        )

    def predict(self, users_df: DataFrame) -> DataFrame:
        """Return (id, probabilities) per user. Null and unseen categories are encoded as all zeros."""
        features_df = with_vector(users_df, self.layout, CATEGORICAL_COLUMNS).select(
            "id", FEATURES
        )
        weights = self.weights
        return with_probabilities(
            features_df,
            lambda vectors: _compute_logits(
                weights, *to_coo_arrays(vectors)[:2], len(vectors)
            ),
        )


def _batch_to_arrays(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    row_idx, feature_idx, _ = to_coo_arrays(batch[FEATURES])
    return row_idx, feature_idx, batch["label"].to_numpy(), batch["share"].to_numpy()


def _compute_logits(
    weights: np.ndarray, row_idx: np.ndarray, feature_idx: np.ndarray, n_rows: int
) -> np.ndarray:
    return np.array(
        [
            coefs[-1] + np.bincount(row_idx, coefs[feature_idx], n_rows)
            for coefs in weights
        ]
    )


def _loss_and_gradient(
    weights: np.ndarray, block: tuple[np.ndarray, ...]
) -> tuple[float, np.ndarray]:
    row_idx, feature_idx, label, sample_weight = block
    probability = softmax(_compute_logits(weights, row_idx, feature_idx, len(label)))
    errors = (probability - (label == np.arange(len(weights))[:, None])) * sample_weight
    gradient = [
        np.append(
            np.bincount(feature_idx, error[row_idx], weights.shape[1] - 1), error.sum()
        )
        for error in errors
    ]
    return -sample_weight @ np.log(probability[label, np.arange(len(label))]), np.array(
        gradient
    )


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    gradient_tol: float,
) -> tuple[np.ndarray, int]:
    """Run L-BFGS with backtracking line search on a strongly convex objective. Return the solution and evaluation count."""
    (loss, gradient), n_evals = objective(x), 1
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    step_size = 1.0
    while np.linalg.norm(gradient) > gradient_tol and n_evals < MAX_EVALUATIONS:
        step = -step_size * _apply_inverse_hessian(gradient, history)
        (new_loss, new_gradient), n_evals = objective(x + step), n_evals + 1
        if new_loss <= loss + 1e-4 * np.vdot(gradient, step):
            history.append((step, new_gradient - gradient))
            x = x + step
            loss = new_loss
            gradient = new_gradient
            step_size = 1.0
        else:
            step_size /= 2
    return x, n_evals


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Run the L-BFGS two-loop recursion over the (step, gradient difference) pairs in `history`."""
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(np.vdot(step, direction) / np.vdot(step, grad_diff))
        direction -= alphas[-1] * grad_diff
    if history:
        step, grad_diff = history[-1]
        direction *= np.vdot(step, grad_diff) / np.vdot(grad_diff, grad_diff)
    for step, grad_diff in history:
        direction += (
            alphas.pop() - np.vdot(grad_diff, direction) / np.vdot(step, grad_diff)
        ) * step
    return direction
