"""Pre-training diagnostics for detecting uninformative, redundant or drifting features."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    log1p,
    sqrt,
    when,
)

from tripcast.functions.values import array_literal, present, safe_divide, sum_if
from tripcast.operators.activity import SUMMING_SETTINGS, action_counts
from tripcast.operators.layout import COUNT, Layout
from tripcast.operators.pruning import KEPT, evaluate_features
from tripcast.operators.small import create_local_df
from tripcast.operators.statistics import correlations, describe_vectors
from tripcast.operators.vectors import FEATURES, assemble_vectors, reindex_vector
from tripcast.operators.vocabulary import PAIR_COLUMNS, melt
from tripcast.plans.features import build_features
from tripcast.schemas import ACTION_COLUMNS, CATEGORICAL_COLUMNS, LABEL, TEST, TRAIN
from tripcast.session import materialize, new_scratch_path, preferring
from tripcast.sources.feature_tables import FeatureSet
from tripcast.sources.inputs import Source, read_table, read_users
from tripcast.sources.scratch import Scratch


def feature_summary(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Compute summary statistics per feature and split, including zeros, to detect constant, sparse or drifting features."""
    features_df, layout = build_features(
        spark, source, output or new_scratch_path(spark, "feature-summary")
    )
    stats = describe_vectors(features_df, "split", [TRAIN, TEST])
    return stats.withColumn(
        "position", layout.name_at(col("position"))
    ).withColumnRenamed("position", "feature")


def prune_features(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    min_percent: float = 1,
) -> DataFrame:
    """Drop constant, duplicate and rare features, and return the outcome and reason for each feature.

    A feature is rare if it is nonzero for fewer than `min_percent` percent of labelled users. Retained features are
    written to `<output>/wide` and `<output>/layout`, sorted by name; `position` is the index in that order.
    """
    output = output or new_scratch_path(spark, "pruned-features")
    features_df, layout = build_features(spark, source, output)
    results = evaluate_features(features_df, layout, min_percent)
    pruned_layout = Layout(
        result.feature for result in results if result.verdict == KEPT
    )
    FeatureSet(
        features_df.withColumn(
            FEATURES, reindex_vector(col(FEATURES), layout, pruned_layout)
        ),
        pruned_layout,
    ).save_wide(f"{output}/wide")
    pruned_layout.save(spark, f"{output}/layout")
    positions = {name: position for position, name in enumerate(pruned_layout.names)}
    report_rows = (
        (feature.name, *details, positions.get(feature.name))
        for feature, *details in results
    )
    return create_local_df(
        spark,
        report_rows,
        "feature string, n_nonzero bigint, verdict string, same_as string, position int",
    )


def category_label_association(spark: SparkSession, source: Source) -> DataFrame:
    """Compute chi-square and Cramer's V between each categorical user column and the destination label."""
    users = read_table(spark, source, "train_users")
    label_counts = users.groupBy(LABEL).agg(count("*").alias("of_label"))
    n_users, n_labels = map(
        lit, label_counts.agg(F.sum("of_label").cast("double"), count("*")).first()
    )
    contingency = (
        melt(users, CATEGORICAL_COLUMNS, [LABEL])
        .groupBy(*PAIR_COLUMNS, LABEL)
        .count()
        .join(label_counts, LABEL)
    )
    value_share = col("of_value") / n_users
    expected = value_share * col("of_label")
    # An empty cell contributes its expected count, so one term covers all labels that never occur with a value.
    chi_square = F.sum((col("count") - expected) ** 2 / expected) + value_share * (
        n_users - F.sum("of_label")
    )
    column_stats = (
        contingency.withColumn(
            "of_value", F.sum("count").over(Window.partitionBy(*PAIR_COLUMNS))
        )
        .groupBy(*PAIR_COLUMNS, "of_value")
        .agg(chi_square.alias("chi"))
        .groupBy("column_name")
        .agg(count("*").alias("n_values"), F.sum("chi").alias("chi"))
    )
    dof = (col("n_values") - 1) * (n_labels - 1)
    return column_stats.select(
        "column_name",
        "n_values",
        dof.alias("dof"),
        when(dof > 0, col("chi")).otherwise(0.0).alias("chi_square"),
        sqrt(safe_divide("chi", n_users * (least("n_values", n_labels) - 1))).alias(
            "cramers_v"
        ),
    )


def count_feature_correlation(
    spark: SparkSession, source: Source, *, at_least: float = 0.8
) -> DataFrame:
    """Find highly correlated pairs of activity count features, using Pearson's r of ln(1 + count) across users."""
    if at_least <= 0:
        raise ValueError(
            "at_least must be above 0, because counts that no user has together are not compared."
        )
    sessions = read_table(spark, source, "sessions").filter(present("user_id"))
    with preferring(spark, SUMMING_SETTINGS), Scratch(spark, "counts") as scratch:
        counts = scratch.store(action_counts(sessions))
        layout = Layout.fit(
            counts.select(*PAIR_COLUMNS).distinct(),
            dict.fromkeys(ACTION_COLUMNS, COUNT),
        )
        vectors = materialize(
            assemble_vectors(counts.withColumn("amount", log1p("amount")), "id", layout)
        )
    names = array_literal(
        [f"{feature.column}={feature.value}" for feature in layout], "string"
    )
    name_a = names[col("a")]
    name_b = names[col("b")]
    correlated = correlations(vectors).filter(col("correlation") >= at_least)
    return correlated.select(
        least(name_a, name_b).alias("feature_a"),
        greatest(name_a, name_b).alias("feature_b"),
        "n_both",
        "correlation",
    )


def train_test_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Measure distribution drift in each categorical column between the training users and the later test users.

    `distance` is the total variation distance: 0 for identical distributions, 1 for those with no value in common.
    """
    users = read_users(spark, source)
    train_count = count_if(col("split") == TRAIN)
    test_count = count_if(col("split") == TEST)
    n_train, n_test = map(lit, users.agg(train_count, test_count).first())
    value_counts = (
        melt(users, CATEGORICAL_COLUMNS, ["split"])
        .groupBy(*PAIR_COLUMNS)
        .agg(train_count.alias(TRAIN), test_count.alias(TEST))
    )
    return value_counts.groupBy("column_name").agg(
        count_if(col(TRAIN) == 0).alias("n_new"),
        count_if(col(TEST) == 0).alias("n_gone"),
        safe_divide(sum_if(col(TRAIN) == 0, TEST), n_test).alias("new_share"),
        (
            F.sum(F.abs(safe_divide(TRAIN, n_train) - safe_divide(TEST, n_test))) / 2
        ).alias("distance"),
    )
