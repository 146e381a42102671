"""Encoding and decoding of class labels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, posexplode

from tripcast.functions.ranking import top_k_classes
from tripcast.functions.values import array_literal, lookup_code, present, sum_if
from tripcast.operators.small import collect_at_most
from tripcast.schemas import LABEL

# Capped because every scored row carries one probability per class.
MAX_CLASSES = 1_000

TOP_K = 5
RANKING_COLUMNS = "id string, rank int, country string, probability double"


def count_labels(df: DataFrame, column: str = LABEL) -> dict[str, int]:
    """Return the row count per label, with labels in code-point order."""
    counts_df = df.filter(present(column)).groupBy(column).count()
    return dict(sorted(collect_at_most(counts_df, MAX_CLASSES, "labels")))


def fit_labels(df: DataFrame, column: str = LABEL) -> list[str]:
    """Return the distinct labels in code-point order. A label's code is its index."""
    return list(count_labels(df, column))


def encode_label(labels: Sequence[str], column: str = LABEL) -> Column:
    """Map a label column to its code, or to null if the label is missing or unknown."""
    return lookup_code({label: code for code, label in enumerate(labels)}, col(column))


def decode_label(labels: Sequence[str], code: Column) -> Column:
    """Map a code back to its label."""
    return array_literal(labels, "string")[code]


def explode_probabilities(scored_df: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Explode `probabilities` into one (country, class_index, probability) row per class."""
    passthrough_cols = [name for name in scored_df.columns if name != "probabilities"]
    exploded_df = scored_df.select(
        *passthrough_cols,
        posexplode("probabilities").alias("class_index", "probability"),
    )
    return exploded_df.select(
        *passthrough_cols,
        decode_label(labels, col("class_index")).alias("country"),
        "class_index",
        "probability",
    )


def collect_probabilities(exploded_df: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Invert `explode_probabilities`: group (id, country, probability) into (id, probabilities). Missing classes get 0."""
    class_probabilities = (
        sum_if(col("code") == code, "probability") for code in range(len(labels))
    )
    encoded_df = exploded_df.withColumn("code", encode_label(labels, "country"))
    return encoded_df.groupBy("id").agg(
        array(*class_probabilities).alias("probabilities")
    )


def top_destinations(
    scored_df: DataFrame, labels: Sequence[str], k: int = TOP_K
) -> DataFrame:
    """Explode `probabilities` into (rank, country, probability) rows for the top `k` classes."""
    passthrough_cols = [name for name in scored_df.columns if name != "probabilities"]
    exploded_df = scored_df.select(
        *passthrough_cols,
        posexplode(top_k_classes(col("probabilities"), k)).alias("place", "choice"),
    )
    country = decode_label(labels, col("choice.class_index"))
    return exploded_df.select(
        *passthrough_cols,
        (col("place") + 1).alias("rank"),
        country.alias("country"),
        "choice.probability",
    )
