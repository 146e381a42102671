"""Quantile binning of features into candidate split thresholds for tree training."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    floor,
    greatest,
    lead,
    least,
    lit,
    log2,
    rint,
    when,
)

from tripcast.functions.values import fill_zero
from tripcast.operators.small import collect_at_most
from tripcast.operators.vectors import explode_vectors

MAX_FEATURE_VALUE = 1e300
_SIGNIFICANT_BITS = 12


class Bins(NamedTuple):
    """Bins covering the non-zero values of all features, sorted by feature and then by value. Zero has no bin.

    Each bin defines one candidate split, `amount > threshold`. The split separates the bins in [`first`, `end`),
    which have the same sign and are at least as far from zero, from all other values of the feature.
    """

    feature: np.ndarray
    upper: np.ndarray
    threshold: np.ndarray
    first: np.ndarray
    end: np.ndarray


def fit_bins(df: DataFrame, n_rows: int, n_features: int, max_bins: int) -> Bins:
    """Compute bins of about `n_rows / max_bins` rows per feature, always with a boundary on each side of zero.

    Boundaries come from counts over all rows rather than a sample, so they do not depend on the partitioning.
    """
    counts_df = (
        explode_vectors(df)
        .groupBy("position", _quantize(fill_zero("amount")).alias("edge"))
        .count()
    )
    sign_window = Window.partitionBy("position", col("edge") > 0).orderBy("edge")
    cum_count = F.sum("count").over(sign_window)
    quantile, prev_quantile = (
        floor(n * max_bins / max(n_rows, 1))
        for n in (cum_count, cum_count - col("count"))
    )
    edges_df = (
        counts_df.filter(col("edge") != 0)
        .withColumns(
            {
                "is_last": lead("edge").over(sign_window).isNull(),
                "is_cut": quantile > prev_quantile,
            }
        )
        .filter(col("is_last") | col("is_cut"))
        .select("position", "edge", "is_last")
    )
    edge_rows = sorted(
        map(tuple, collect_at_most(edges_df, n_features * (max_bins + 2), "bins"))
    )
    feature, edge, is_last = np.array(edge_rows, dtype=float).reshape(-1, 3).T
    return _build_bins(feature.astype(np.int32), edge, is_last.astype(bool))


def _quantize(value: Column) -> Column:
    """Round the value up to a few significant bits to bound the cardinality of each feature."""
    clipped = greatest(least(value, lit(MAX_FEATURE_VALUE)), lit(-MAX_FEATURE_VALUE))
    step = F.pow(
        lit(2.0), greatest(floor(log2(F.abs(clipped))) - _SIGNIFICANT_BITS, lit(-1000))
    )
    is_small_integer = (value == rint(value)) & (F.abs(value) <= 2**_SIGNIFICANT_BITS)
    return when(is_small_integer, value).otherwise(ceil(clipped / step) * step)


def _build_bins(feature: np.ndarray, edge: np.ndarray, is_last: np.ndarray) -> Bins:
    index = np.arange(len(edge))
    is_positive = edge > 0
    group_ends = np.flatnonzero(is_last) + 1
    sign_group = np.searchsorted(group_ends, index, side="right")
    group_start = np.append(0, group_ends)[sign_group]
    group_end = group_ends[sign_group]
    upper = np.where(
        is_last, np.where(is_positive, MAX_FEATURE_VALUE, np.nextafter(0, -1)), edge
    )
    lower = np.where(index == group_start, 0, np.roll(upper, 1))
    return Bins(
        feature=feature,
        upper=upper,
        threshold=np.where(is_positive, lower, upper),
        first=np.where(is_positive, index, group_start),
        end=np.where(is_positive, group_end, index + 1),
    )
