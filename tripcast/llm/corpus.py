"""Corpus table readers and the train/hold-out split for each model.

A corpus folder contains `documents.parquet` (doc_id, text, lang, source, n_chars), `labels.parquet` (doc_id, quality,
toxic) and `benchmark.parquet` (item_id, text).
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32


class HoldOut(NamedTuple):
    """A hash-based hold-out split: the documents where `crc32(str(doc_id)) % n_folds == remainder`."""

    n_folds: int
    remainder: int

    def contains(self) -> Column:
        """Check whether a row is held out of training. Rows with a null `doc_id` are never held out."""
        return (crc32(col("doc_id").cast("string")) % self.n_folds).eqNullSafe(
            self.remainder
        )


TOXICITY_HOLD_OUT = HoldOut(5, 0)
LANGUAGE_HOLD_OUT = HoldOut(3, 1)
QUALITY_HOLD_OUT = HoldOut(3, 1)


def read_corpus_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the corpus folder."""
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{table_name}.parquet")


def read_training_labels(
    spark: SparkSession, folder: str, label_column: str, hold_out: HoldOut
) -> DataFrame:
    """Read (doc_id, label) from `label_column` of the labels table, excluding held-out documents."""
    labels_df = read_corpus_table(spark, folder, "labels")
    return labels_df.filter(~hold_out.contains()).select(
        "doc_id", col(label_column).alias("label")
    )
