"""The baseline that a tuned model must beat: predict the majority label for each value of a single column."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, min_by, struct, when

from tripcast.functions.values import sum_if
from tripcast.models.tuning import Scores
from tripcast.operators.small import collect_at_most
from tripcast.operators.vocabulary import PAIR_COLUMNS, melt
from tripcast.schemas import LABEL
from tripcast.session import materialize


def cross_validate_columns(
    users_df: DataFrame, columns: Sequence[str], n_folds: int
) -> Scores:
    """Return the majority rule's accuracy per column and fold, given labelled users with a `fold` column.

    Accuracy is computed from counts per value, label and fold, so users are never scored individually. A value
    unseen in the training folds falls back to their overall majority label.
    """
    folds = range(n_folds)
    count_cols = [f"n_{fold}" for fold in folds]
    counts_df = materialize(
        melt(users_df, columns, [LABEL, "fold"])
        .groupBy(*PAIR_COLUMNS, LABEL)
        .agg(*(count_if(col("fold") == fold).alias(count_cols[fold]) for fold in folds))
    )
    per_label_df = counts_df.groupBy(LABEL).agg(
        *(F.sum(count_col).alias(count_col) for count_col in count_cols)
    )
    fallbacks = per_label_df.agg(
        *(_majority_label_value(LABEL, fold, folds) for fold in folds)
    ).first()
    correct_counts = (
        coalesce(
            _majority_label_value(count_col, fold, folds),
            sum_if(col(LABEL) == fallback, count_col),
        ).alias(f"right_{fold}")
        for fold, count_col, fallback in zip(folds, count_cols, fallbacks, strict=True)
    )
    per_value_df = counts_df.groupBy(*PAIR_COLUMNS).agg(
        *correct_counts,
        *(F.sum(count_col).alias(count_col) for count_col in count_cols),
    )
    totals_df = per_value_df.groupBy("column_name").agg(
        *(F.sum(name).alias(name) for name in per_value_df.columns[2:])
    )
    totals_by_column = {
        row.column_name: row.asDict()
        for row in collect_at_most(totals_df, len(columns), "columns")
    }

    def accuracy(column: str, fold: int) -> Fraction | None:
        n_users = totals_by_column.get(column, {}).get(count_cols[fold])
        return (
            Fraction(totals_by_column[column][f"right_{fold}"], n_users)
            if n_users
            else None
        )

    return Scores([[accuracy(column, fold) for fold in folds] for column in columns])


def _majority_label_value(column: str, fold: int, folds: range) -> Column:
    """Aggregate over labels to get `column` for the majority label outside `fold`, or null if the other folds are empty."""
    train_count = sum(col(f"n_{other}") for other in folds if other != fold)
    return min_by(column, when(train_count > 0, struct(-train_count, LABEL)))
