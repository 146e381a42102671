"""Baseline probability model: Laplace-smoothed destination frequencies per user segment."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    map_from_entries,
    struct,
    transform,
    try_element_at,
)

from tripcast.functions.values import array_literal, null_safe_join_condition
from tripcast.models.labels import encode_label, fit_labels
from tripcast.sources.tables import Table

SEGMENT_COLUMNS = ("gender", "language", "signup_app")


@dataclass(frozen=True)
class SegmentRates:
    """Per-segment class probabilities: (m + 1) / (n + K) for a class with m of the segment's n users, given K classes.

    `table` has one row per segment, with its user count per class (`counts`) and its `probabilities`.
    """

    table: DataFrame
    labels: list[str]

    @classmethod
    def fit(cls, users_df: DataFrame) -> Self:
        """Fit the rates from labelled user counts per segment. Null is treated as its own segment value."""
        labels = fit_labels(users_df)
        class_counts_df = users_df.groupBy(
            *SEGMENT_COLUMNS, encode_label(labels).alias("label")
        ).count()
        segment_counts_df = class_counts_df.groupBy(*SEGMENT_COLUMNS).agg(
            map_from_entries(collect_list(struct("label", "count"))).alias("counts"),
            F.sum("count").alias("n"),
        )
        probabilities = transform(
            array_literal(range(len(labels)), "int"),
            lambda code: (coalesce(try_element_at("counts", code), lit(0)) + 1)
            / (col("n") + len(labels)),
        )
        return cls(
            segment_counts_df.select(
                *SEGMENT_COLUMNS, "counts", probabilities.alias("probabilities")
            ),
            labels,
        )

    def save(self, path: str) -> Self:
        """Save and reload the rates. With their size known, the join in `predict` can broadcast them or split skewed segments."""
        output_table = Table(self.table.sparkSession, path)
        output_table.replace(self.table, notes={"labels": self.labels})
        return type(self)(output_table.read_lookup(), self.labels)

    def predict(self, users_df: DataFrame) -> DataFrame:
        """Return (id, probabilities) per user. Unseen segments get a uniform distribution."""
        uniform = array_literal([1 / len(self.labels) for _ in self.labels], "double")
        joined_df = users_df.alias("user").join(
            self.table.alias("rate"),
            null_safe_join_condition("user", "rate", SEGMENT_COLUMNS),
            "left",
        )
        return joined_df.select(
            "id", coalesce("probabilities", uniform).alias("probabilities")
        )

    def training_scores(self) -> DataFrame:
        """Return (label, weight, probabilities) for the training data, one row per segment and label."""
        return self.table.select(
            explode("counts").alias("label", "weight"), "probabilities"
        )
