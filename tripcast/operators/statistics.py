"""Sparse vector statistics. Only non-zero entries are processed; implicit zeros are accounted for analytically."""

import itertools
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    map_from_arrays,
    map_from_entries,
    sqrt,
    struct,
    try_element_at,
    var_pop,
    when,
)

from tripcast.functions.values import array_literal, safe_divide
from tripcast.operators.vectors import FEATURES, explode_vectors, to_coo_arrays

# Number of features per matrix multiplication tile, which bounds the size of a task's dense matrices.
TILE = 1_024


def describe_vectors(rows: DataFrame, by: str, groups: Sequence[str]) -> DataFrame:
    """Compute count, mean, population stddev, min and max, including zeros, per group and position set in any row."""
    group_sizes = rows.agg(*(count_if(col(by) == group) for group in groups)).first()
    size_by_group = map_from_arrays(
        array_literal(groups, "string"), array_literal(group_sizes, "bigint")
    )
    stats_struct = struct(
        count("*").alias("n_nonzero"),
        avg("amount").alias("mean"),
        var_pop("amount").alias("variance"),
        F.min("amount").alias("low"),
        F.max("amount").alias("high"),
    )
    nonzero_stats = (
        explode_vectors(rows, by)
        .groupBy("position", by)
        .agg(stats_struct.alias("found"))
        .groupBy("position")
        .agg(map_from_entries(collect_list(struct(by, "found"))).alias("found"))
        .select("*", explode(size_by_group).alias(by, "n_users"))
        .withColumn("found", try_element_at("found", by))
        .select(by, "position", "n_users", "found.*")
        .fillna(0)
    )
    density = coalesce(safe_divide("n_nonzero", "n_users"), lit(0.0))
    implicit_zero = when(density < 1, 0.0)
    min_value = least("low", implicit_zero)
    max_value = greatest("high", implicit_zero)
    variance = density * col("variance") + density * (1 - density) * col("mean") ** 2
    return nonzero_stats.select(
        by,
        "position",
        "n_users",
        "n_nonzero",
        (density * col("mean")).alias("mean_value"),
        when(min_value == max_value, 0.0)
        .otherwise(sqrt(variance))
        .alias("stddev_value"),
        min_value.alias("min_value"),
        max_value.alias("max_value"),
        (min_value == max_value).alias("is_constant"),
    )


def correlations(rows: DataFrame) -> DataFrame:
    """Return (a, b, n_both, correlation) for non-constant positions a < b that co-occur in at least one row.

    Each batch is reduced to partial cross products, so nothing is emitted per row. Two feature tiles are multiplied
    only over rows with entries in both, so rare features are cheap. `rows` is scanned several times and should be
    materialized.
    """
    stats = describe_vectors(rows.withColumn("rows", lit("all")), "rows", ["all"])
    non_constant = stats.filter(~col("is_constant")).select(
        "position", "n_users", "mean_value", "stddev_value"
    )
    pair_stats = (
        rows.select(FEATURES)
        .mapInArrow(
            partial(_partial_cross_products, width=TILE),
            "a bigint, b bigint, product double, n_both bigint",
        )
        .groupBy("a", "b")
        .agg(F.sum("product").alias("product"), F.sum("n_both").alias("n_both"))
        .join(non_constant.toDF("a", "n_users", "mean_a", "stddev_a"), "a")
        .join(
            non_constant.toDF("b", "n_users", "mean_b", "stddev_b").drop("n_users"), "b"
        )
    )
    covariance = col("product") / col("n_users") - col("mean_a") * col("mean_b")
    correlation = least(
        safe_divide(covariance, col("stddev_a") * col("stddev_b")), lit(1.0)
    )
    return pair_stats.select("a", "b", "n_both", correlation.alias("correlation"))


def _partial_cross_products(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for left, right in itertools.combinations_with_replacement(
            _iter_tiles(batch[FEATURES], width), 2
        ):
            if not (row_mask := left.sets_any & right.sets_any).any():
                continue
            (positions_a, matrix_a), (positions_b, matrix_b) = left.dense(
                row_mask
            ), right.dense(row_mask)
            cooccurrence = (matrix_a != 0).astype(np.float32).T @ (
                matrix_b != 0
            ).astype(np.float32)
            i, j = np.nonzero(
                np.triu(cooccurrence, 1) if left is right else cooccurrence
            )
            pairs = {
                "a": np.minimum(positions_a[i], positions_b[j]),
                "b": np.maximum(positions_a[i], positions_b[j]),
            }
            yield pa.record_batch(
                pairs
                | {
                    "product": (matrix_a.T @ matrix_b)[i, j],
                    "n_both": cooccurrence[i, j].astype(np.int64),
                }
            )


class _Tile(NamedTuple):
    """A batch's COO entries for a subset of features, with a mask of the rows that have at least one entry."""

    row: np.ndarray
    position: np.ndarray
    amount: np.ndarray
    sets_any: np.ndarray

    def dense(self, row_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions set in the selected rows and a dense [row, position] matrix of their amounts."""
        entry_mask = row_mask[self.row]
        rows, row_idx = np.unique(self.row[entry_mask], return_inverse=True)
        positions, col_idx = np.unique(self.position[entry_mask], return_inverse=True)
        matrix = np.zeros((len(rows), len(positions)))
        matrix[row_idx, col_idx] = self.amount[entry_mask]
        return positions.astype(np.int64), matrix


def _iter_tiles(vectors: pa.MapArray, width: int) -> Iterator[_Tile]:
    """Yield tiles of the batch's features by descending frequency, so that only the first tiles span many rows."""
    row, position, amount = to_coo_arrays(vectors)
    _, feature_idx, counts = np.unique(
        position, return_inverse=True, return_counts=True
    )
    tile_idx = (np.argsort(np.argsort(-counts)) // width)[feature_idx]
    for entry_idx in np.split(
        np.argsort(tile_idx, kind="stable"), np.cumsum(np.bincount(tile_idx))[:-1]
    ):
        row_mask = np.bincount(row[entry_idx], minlength=len(vectors)) > 0
        yield _Tile(row[entry_idx], position[entry_idx], amount[entry_idx], row_mask)
