"""Detection of constant, duplicate and rare features for pruning."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, lit, struct, when, xxhash64

from tripcast.operators.layout import Feature, Layout
from tripcast.operators.small import collect_at_most
from tripcast.operators.vectors import explode_vectors
from tripcast.schemas import TRAIN

CONSTANT = "constant"
DUPLICATE = "duplicate"
RARE = "rare"
KEPT = "kept"


class PruningDecision(NamedTuple):
    """A feature's non-zero count among labelled users, its pruning outcome and the feature it duplicates, if any."""

    feature: Feature
    n_nonzero: int
    verdict: str
    same_as: str | None


def evaluate_features(
    df: DataFrame, layout: Layout, min_percent: float
) -> list[PruningDecision]:
    """Return a pruning decision, based on the labelled rows, for every feature set in any row, sorted by name.

    To avoid pairwise comparison, each feature gets an order-independent 128-bit hash of its (id, amount) entries.
    A feature is a duplicate if its hash matches that of a feature earlier in name order.
    """
    is_labelled = col("split") == TRAIN
    amount = when(is_labelled, col("amount"))
    hash_parts = (
        bit_xor(when(is_labelled, xxhash64(lit(salt), "id", "amount")))
        for salt in range(2)
    )
    feature_stats = (
        explode_vectors(df, "split", "id")
        .groupBy("position")
        .agg(count(amount), F.min(amount) == F.max(amount), struct(*hash_parts))
    )
    stats_rows = collect_at_most(feature_stats, len(layout), "positions")
    names = layout.names
    n_users = df.filter(is_labelled).count()
    first_name_by_hash = {}
    decisions = []
    for position, n_nonzero, has_single_value, feature_hash in sorted(
        stats_rows, key=lambda row: names[row.position]
    ):
        canonical_name = first_name_by_hash.setdefault(feature_hash, names[position])
        if n_nonzero == 0 or (n_nonzero == n_users and has_single_value):
            verdict = CONSTANT
        elif canonical_name != names[position]:
            verdict = DUPLICATE
        else:
            verdict = RARE if 100 * n_nonzero < min_percent * n_users else KEPT
        decisions.append(
            PruningDecision(
                layout.features[position],
                n_nonzero,
                verdict,
                canonical_name if verdict == DUPLICATE else None,
            )
        )
    return decisions
