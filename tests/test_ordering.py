"""Tests for ranks, folds and medians over groups that span many partitions."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from tripcast.operators.ordering import exact_medians, with_folds, with_running_total
from tripcast.operators.small import create_local_df
from tripcast.session import preferring


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with preferring(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with about 50% of rows on one hot key, 20% on the null key, and the rest in small groups."""
    rng = np.random.default_rng(0)
    groups = rng.choice(["hot"] * 25 + [None] * 10 + list("abcdefghijklmno"), 2_000)
    rows = zip(
        groups,
        rng.permutation(2_000).tolist(),
        rng.integers(-20, 200, 2_000).tolist(),
        strict=True,
    )
    return create_local_df(
        spark, [*rows, ("single", -1, 3)], "g string, k bigint, w bigint"
    )


def test_running_totals_continue_across_partitions(skewed):
    result = (
        with_running_total(skewed, ["g"], ["k"], col("w")).toPandas().sort_values("k")
    )

    weights = result.groupby("g", dropna=False).w
    assert len(result) == 2_001
    assert result.running.equals(weights.cumsum())
    assert result.total.equals(weights.transform("sum"))


def test_hot_key_is_ranked_across_multiple_tasks(skewed):
    ranked = (
        with_running_total(skewed, ["g"], ["k"], lit(1))
        .withColumn("task", spark_partition_id())
        .toPandas()
    )

    assert ranked[ranked.g == "hot"].task.value_counts(normalize=True).max() < 0.4


@pytest.mark.parametrize("n_folds", [3, 5])
def test_folds_are_contiguous_with_larger_folds_first(skewed, n_folds):
    result = with_folds(skewed, "g", "k", n_folds).toPandas().sort_values("k")

    for _, group in result.groupby("g", dropna=False):
        blocks = np.array_split(group.fold.to_numpy(), n_folds)
        assert all((block == fold).all() for fold, block in enumerate(blocks))


@pytest.mark.parametrize("large", [[], ["hot", "a", "single"]])
def test_medians_are_exact_for_small_and_large_groups(spark, skewed, large):
    df = skewed.dropna()
    large_keys_df = create_local_df(spark, ([key] for key in large), "g string")

    result = exact_medians(
        df.groupBy("g", "w").count(), "g", "w", large_keys_df
    ).toPandas()

    expected = df.toPandas().groupby("g").w.median()
    pd.testing.assert_series_equal(
        result.set_index("g")["median"].sort_index(), expected, check_names=False
    )


def test_with_folds_handles_empty_input(skewed):
    assert with_folds(skewed.limit(0), "g", "k", 3).count() == 0
