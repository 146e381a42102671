"""Exact ranks, running totals, folds and medians that stay parallel on skewed data.

A plain window sends each group to one task. These operators range-partition the rows by sort order instead, so
a large group spans many tasks and only subtotals are exchanged between partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    floor,
    least,
    lit,
    spark_partition_id,
    when,
)

from tripcast.functions.values import null_safe_join_condition
from tripcast.session import materialize


def with_running_total(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], weight: Column
) -> DataFrame:
    """Add `running`, the sum of `weight` up to and including the row, and `total`, its sum over the group.

    Rows should be unique on (group_by, order_by); aggregate them first if they are not.
    """
    # Range bounds are sampled, so materialize to keep them identical for both branches below and for any retry.
    partitioned = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    segment_keys = ["_range", *group_by]
    group_window = Window.partitionBy(*group_by)
    subtotal = F.sum("_subtotal")
    # Only groups that span a partition boundary need offsets, so this has at most two rows per partition.
    boundary_offsets = (
        partitioned.groupBy(*segment_keys)
        .agg(F.sum(weight).alias("_subtotal"))
        .select(
            *segment_keys,
            (subtotal.over(group_window.orderBy("_range")) - col("_subtotal")).alias(
                "_before"
            ),
            subtotal.over(group_window).alias("_total"),
            count("*").over(group_window).alias("_pieces"),
        )
        .filter(col("_pieces") > 1)
    )
    segment_window = Window.partitionBy(
        *(f"row.{name}" for name in segment_keys)
    ).orderBy(*order_by)
    local_running = F.sum(weight).over(
        segment_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local_total = F.sum(weight).over(
        segment_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        partitioned.repartitionById(
            max(1, partitioned.rdd.getNumPartitions()), "_range"
        )
        .alias("row")
        .join(
            broadcast(boundary_offsets).alias("crossing"),
            null_safe_join_condition("row", "crossing", segment_keys),
            "left",
        )
        .select(
            *(f"row.{name}" for name in df.columns),
            (local_running + coalesce("_before", lit(0))).alias("running"),
            coalesce("_total", local_total).alias("total"),
        )
    )


def with_row_number(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group, in the given order."""
    return (
        with_running_total(df, group_by, order_by, lit(1))
        .drop("total")
        .withColumnRenamed("running", output_col)
    )


def with_folds(df: DataFrame, label: str, key: str, n_folds: int) -> DataFrame:
    """Add a stratified `fold`: split each label's rows by key order into near-equal contiguous folds, larger first."""
    if n_folds < 2:
        raise ValueError(f"There must be at least two folds, not {n_folds}.")
    ranked = with_running_total(df, [label], [key], lit(1))
    fold_size = floor(col("total") / n_folds)
    remainder = col("total") % n_folds
    fold_ends = (
        fold_size * fold + least(remainder, lit(fold)) for fold in range(1, n_folds)
    )
    fold = sum(((col("running") > end).cast("int") for end in fold_ends), lit(0))
    return ranked.select(*df.columns, fold.alias("fold"))


def value_at_rank(value_col: str, rank: Column) -> Column:
    """Return an aggregate that selects the value at a 1-based rank from `with_running_total` of value counts."""
    return F.min(when(col("running") >= rank, col(value_col)))


def exact_medians(
    counts: DataFrame, key: str, value_col: str, skewed_keys: DataFrame
) -> DataFrame:
    """Compute exact (key, median) rows from non-null values' `count`, averaging the middle two for even totals.

    Groups listed in `skewed_keys` are ranked across multiple tasks; every other group is ranked in a single task.
    """
    key_window = Window.partitionBy(key)
    totals = {
        "running": F.sum("count").over(key_window.orderBy(value_col)),
        "total": F.sum("count").over(key_window),
    }
    unskewed = counts.join(skewed_keys, key, "left_anti").withColumns(totals)
    skewed = with_running_total(
        counts.join(skewed_keys, key, "left_semi"), [key], [value_col], col("count")
    )
    mid_rank = (col("total") + 1) / 2
    median = (
        (
            value_at_rank(value_col, floor(mid_rank))
            + value_at_rank(value_col, ceil(mid_rank))
        )
        / 2
    ).alias("median")
    return unskewed.groupBy(key).agg(median).union(skewed.groupBy(key).agg(median))
