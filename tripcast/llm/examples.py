"""Sample a bounded set of labelled texts for training a classifier."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from tripcast.llm.columns import sanitized_text


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return (text, label, draw) for at most `max_examples` documents labelled 0 or 1 in `labels` (doc_id, label).

    Documents are sampled by a hash of their id. Examples are deduplicated by id and by text, taking the majority
    label, or 1 on a tie. `draw` is a hash of the text that can be used to sort and split the examples.
    """
    majority_label = (avg("label") >= 0.5).cast("int").alias("label")
    valid_df = labels.select("doc_id", col("label").cast("int")).filter(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    )
    matched_df = valid_df.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_df = (
        matched_df.groupBy("doc_id")
        .agg(majority_label)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    texts_df = docs.select("doc_id", "text").join(broadcast(sampled_df), "doc_id")
    deduped_df = texts_df.groupBy("doc_id", "label").agg(
        F.max(sanitized_text()).alias("text")
    )
    return deduped_df.groupBy(xxhash64("text").alias("draw")).agg(
        F.max("text").alias("text"), majority_label
    )


def collect_examples(
    examples: DataFrame, n_features: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Collect `features`, `label` and `draw` as arrays, sorted so that the order is independent of partitioning."""
    table = examples.select("features", "label", "draw").toArrow().sort_by("draw")
    features = (
        table["features"].combine_chunks().flatten().to_numpy().reshape(-1, n_features)
    )
    return features, table["label"].to_numpy(), table["draw"].to_numpy()
