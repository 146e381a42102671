"""Evaluation of predicted class probabilities against users' true destinations.

Each job evaluates the table at `scores_path`, which has one (id, country, probability) row per labelled user and
class, as written by `out_of_fold_scores`. If no path is given, it evaluates the segment-rate baseline, which a
model should outperform.
"""

from pyspark.sql import DataFrame, SparkSession

from tripcast.functions.values import array_literal
from tripcast.models import metrics
from tripcast.models.labels import (
    count_labels,
    encode_label,
    fit_labels,
    collect_probabilities,
)
from tripcast.models.segment_rates import SegmentRates
from tripcast.sources.inputs import Source, read_table
from tripcast.sources.tables import Table


def log_loss(
    spark: SparkSession, source: Source, *, scores_path: str | None = None
) -> DataFrame:
    """Compute the multiclass log loss, overall and by true destination."""
    return metrics.loss_by_class(
        *_load_labelled_scores(read_table(spark, source, "train_users"), scores_path)
    )


def ranking_quality(
    spark: SparkSession, source: Source, *, scores_path: str | None = None
) -> DataFrame:
    """Compute hit rate and NDCG at k = 1 to 5, alongside a global popularity baseline."""
    users = read_table(spark, source, "train_users")
    scored, _ = _load_labelled_scores(users, scores_path)
    popularity_scores = scored.withColumn(
        "probabilities", array_literal(count_labels(users).values(), "double")
    )
    baseline_metrics = metrics.ranking_measures(popularity_scores).toDF(
        "k", "popular_hit_rate", "popular_ndcg"
    )
    return metrics.ranking_measures(scored).join(baseline_metrics, "k")


def confusion_matrix(
    spark: SparkSession, source: Source, *, scores_path: str | None = None
) -> DataFrame:
    """Compute the confusion matrix of destinations. On the diagonal, the two shares are recall and precision."""
    return metrics.confusion(
        *_load_labelled_scores(read_table(spark, source, "train_users"), scores_path)
    )


def calibration_table(
    spark: SparkSession, source: Source, *, scores_path: str | None = None
) -> DataFrame:
    """Compare predicted probability with observed frequency, per destination and probability bin of width 0.1."""
    return metrics.calibration(
        *_load_labelled_scores(read_table(spark, source, "train_users"), scores_path)
    )


def class_auc(
    spark: SparkSession, source: Source, *, scores_path: str | None = None
) -> DataFrame:
    """Compute one-vs-rest AUC per destination, to measure class separation that accuracy does not capture."""
    return metrics.area_under_curve(
        *_load_labelled_scores(read_table(spark, source, "train_users"), scores_path)
    )


def _load_labelled_scores(
    users: DataFrame, scores_path: str | None
) -> tuple[DataFrame, list[str]]:
    if scores_path is None:
        baseline = SegmentRates.fit(users)
        return baseline.training_scores(), baseline.labels
    labels = fit_labels(users)
    probabilities = collect_probabilities(
        Table(users.sparkSession, scores_path).read(), labels
    )
    return (
        probabilities.join(
            users.select("id", encode_label(labels).alias("label")), "id"
        ),
        labels,
    )
