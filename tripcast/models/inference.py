"""Forest inference on DataFrames of feature vectors. Each function makes one pass and never shuffles the input rows."""

from collections.abc import Callable, Collection, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripcast.models.forest import (
    NO_SPLIT,
    Forest,
    leaves,
    margins,
    softmax,
    staged_margins,
)
from tripcast.models.metrics import MIN_PROBABILITY
from tripcast.operators.vectors import FEATURES, MAX_DENSE_CELLS


def predict(rows: DataFrame, forest: Forest) -> DataFrame:
    """Replace `features` with `probabilities`: one per class, summing to 1."""
    return with_probabilities(rows, partial(margins, forest))


def with_probabilities(
    rows: DataFrame, score_fn: Callable[[pa.MapArray], np.ndarray]
) -> DataFrame:
    """Replace `features` with the softmax of the scores [class, row] that `score_fn` returns for each batch."""

    def predict_batch(vectors: pa.MapArray) -> list[pa.Array]:
        probabilities = softmax(score_fn(vectors))
        return [
            pa.ListArray.from_arrays(
                np.arange(len(vectors) + 1) * len(probabilities),
                probabilities.T.ravel(),
            )
        ]

    return _map_vectors(rows, predict_batch, "probabilities array<double>")


def explain(rows: DataFrame, forest: Forest) -> DataFrame:
    """Replace `features` with the predicted class, its probability, and each feature's contribution to its score.

    Each split on a row's decision path through the class's trees changes the expected score, and that change is
    attributed to the split's feature. The score equals `baseline`, the expected score, plus the `contributions`.
    """
    expected_values = _expected_values(forest)
    used_features, column_of_node = np.unique(forest.feature, return_inverse=True)
    column_of_node = column_of_node.reshape(forest.feature.shape)

    def explain_batch(vectors: pa.MapArray) -> list[pa.Array]:
        probabilities = softmax(margins(forest, vectors))
        top_class = probabilities.argmax(axis=0)
        row_idx = np.arange(len(vectors))
        contributions = np.zeros((len(vectors), len(used_features)))
        for values, columns, leaf in zip(
            expected_values, column_of_node, leaves(forest, vectors), strict=True
        ):
            node = leaf[top_class, row_idx]
            for _ in range(forest.depth):
                parent = (node - 1) // 2
                contributions[row_idx, columns[top_class, parent]] += (
                    values[top_class, node] - values[top_class, parent]
                )
                node = parent
        row, column = np.nonzero(contributions * (used_features != NO_SPLIT))
        offsets = np.searchsorted(row, np.arange(len(vectors) + 1))
        return [
            pa.array(top_class, pa.int32()),
            pa.array(probabilities[top_class, row_idx]),
            pa.array(expected_values[:, :, 0].sum(axis=0)[top_class]),
            pa.MapArray.from_arrays(
                offsets, used_features[column], contributions[row, column]
            ),
        ]

    added_schema = "class_index int, probability double, baseline double, contributions map<int, double>"
    return _map_vectors(
        rows, explain_batch, added_schema, cells_per_row=len(used_features)
    )


def learning_curves(
    rows: DataFrame, trials: Sequence[tuple[Forest, Collection[int]]]
) -> DataFrame:
    """Return (trial, round_no, n_users, n_right, log_loss) for each (forest, folds) trial and boosting round.

    All trials are evaluated in one pass over the (label, fold, features) rows. Trials with no rows are omitted.
    """

    def evaluate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for trial, (forest, folds) in enumerate(trials):
                fold_batch = batch.filter(
                    np.isin(batch["fold"].to_numpy(), list(folds))
                )
                if len(fold_batch):
                    yield pa.RecordBatch.from_pylist(
                        [
                            {"trial": trial, **metrics}
                            for metrics in _iter_round_metrics(forest, fold_batch)
                        ]
                    )

    schema = (
        "trial bigint, round_no bigint, n_users bigint, n_right bigint, loss double"
    )
    return (
        rows.select("label", "fold", FEATURES)
        .mapInArrow(evaluate_partition, schema)
        .groupBy("trial", "round_no")
        .agg(
            F.sum("n_users").alias("n_users"),
            F.sum("n_right").alias("n_right"),
            (F.sum("loss") / F.sum("n_users")).alias("log_loss"),
        )
    )


def count_node_visits(rows: DataFrame, forest: Forest) -> DataFrame:
    """Count the rows that reach each node as (cell, n_users), where `cell` is the flat index into the forest's arrays."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        visits = np.zeros(forest.feature.shape, np.int64)
        for batch in batches:
            for round_visits, round_leaves in zip(
                visits, leaves(forest, batch[FEATURES]), strict=True
            ):
                round_visits += [
                    np.bincount(leaf_ids, minlength=round_visits.shape[1])
                    for leaf_ids in round_leaves
                ]
        for node in reversed(range(2**forest.depth - 1)):
            visits[..., node] = visits[..., 2 * node + 1] + visits[..., 2 * node + 2]
        yield pa.record_batch(
            {"cell": np.flatnonzero(visits), "n_users": visits[visits > 0]}
        )

    partial_counts = rows.select(FEATURES).mapInArrow(
        count_partition, "cell bigint, n_users bigint"
    )
    return partial_counts.groupBy("cell").agg(F.sum("n_users").alias("n_users"))


def _iter_round_metrics(forest: Forest, batch: pa.RecordBatch) -> Iterator[dict]:
    label = batch["label"].to_numpy()
    for round_no, scores in enumerate(staged_margins(forest, batch[FEATURES])):
        true_class_probability = softmax(scores)[label, np.arange(len(label))]
        n_correct = int((scores.argmax(axis=0) == label).sum())
        loss = float(-np.log(true_class_probability.clip(MIN_PROBABILITY)).sum())
        yield {
            "round_no": round_no,
            "n_users": len(label),
            "n_right": n_correct,
            "loss": loss,
        }


def _expected_values(forest: Forest) -> np.ndarray:
    """Return the cover-weighted mean of the leaf values under each node."""
    expected = forest.value.astype(float)
    for node in reversed(range(2**forest.depth - 1)):
        children = slice(2 * node + 1, 2 * node + 3)
        is_split = forest.feature[..., node] != NO_SPLIT
        weighted_sum = (expected[..., children] * forest.cover[..., children]).sum(
            axis=-1
        )
        expected[..., node] = expected[..., 2 * node + 1]
        np.divide(
            weighted_sum,
            forest.cover[..., node],
            out=expected[..., node],
            where=is_split,
        )
    return expected


def _map_vectors(
    rows: DataFrame,
    batch_fn: Callable[[pa.MapArray], list[pa.Array]],
    added_schema: str,
    cells_per_row: int = 1,
) -> DataFrame:
    """Replace `features` with the output of `batch_fn`, in chunks small enough for a dense matrix `cells_per_row` wide."""
    passthrough_fields = [field for field in rows.schema if field.name != FEATURES]
    schema = StructType([*passthrough_fields, *StructType.fromDDL(added_schema)])
    names = schema.names
    chunk_size = max(1, MAX_DENSE_CELLS // max(1, cells_per_row))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch.slice(start, chunk_size)
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        ):
            yield pa.record_batch(
                [*chunk.drop_columns(FEATURES).columns, *batch_fn(chunk[FEATURES])],
                names=names,
            )

    return rows.mapInArrow(map_partition, schema)
