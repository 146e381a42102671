"""Feature encoders for arbitrary DataFrames. Each returns a `FeatureSet`; call `.wide()` to expand it into columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, map_filter, map_from_arrays

from tripcast.functions.values import array_literal, fill_zero, present
from tripcast.operators.layout import COUNT, FLAG, Layout
from tripcast.operators.vectors import FEATURES, assemble_vectors, with_vector
from tripcast.operators.vocabulary import PAIR_COLUMNS, distinct_values, melt
from tripcast.sources.feature_tables import FeatureSet


def one_hot_encode(
    df: DataFrame, columns: Sequence[str], layout: Layout | None = None
) -> FeatureSet:
    """Replace `columns` with one indicator per non-null value. Pass a saved `layout` to skip fitting."""
    if layout is None:
        layout = Layout.fit(distinct_values(df, columns), dict.fromkeys(columns, FLAG))
    return FeatureSet(with_vector(df, layout, columns).drop(*columns), layout)


def count_encode(
    df: DataFrame, key: str, columns: Sequence[str], layout: Layout | None = None
) -> FeatureSet:
    """Count each non-null value of `columns` per non-null key. Pass a saved `layout` to skip fitting."""
    keyed_df = df.filter(present(key))
    if layout is None:
        layout = Layout.fit(
            distinct_values(keyed_df, columns), dict.fromkeys(columns, COUNT)
        )
    counts_df = (
        melt(keyed_df, columns, [key])
        .groupBy(key, *PAIR_COLUMNS)
        .agg(count("*").alias("amount"))
    )
    return FeatureSet(assemble_vectors(counts_df, key, layout), layout)


def from_wide(
    df: DataFrame, passthrough_columns: Sequence[str], layout: Layout
) -> FeatureSet:
    """Assemble a wide table's numeric columns into sparse vectors, matching them to `layout` by name.

    Columns not in the layout are ignored. Missing features and null or NaN values become 0. Raises `ValueError`
    if the table has none of the layout's columns, because every vector would be identical.
    """
    input_columns = set(df.columns)
    matched_columns = {
        position: name
        for position, name in enumerate(layout.names)
        if name in input_columns
    }
    if len(layout) and not matched_columns:
        raise ValueError(
            f"The table has none of the layout's {len(layout):,} columns, such as {layout.names[0]}."
        )
    # Build a single SQL expression so that hundreds of columns take only one JVM call.
    sql = ", ".join(
        f"double(`{name.replace('`', '``')}`)" for name in matched_columns.values()
    )
    vector = map_from_arrays(
        array_literal(matched_columns, "int"),
        expr(f"array({sql})").cast("array<double>"),
    )
    sparse_vector = map_filter(vector, lambda _, value: fill_zero(value) != 0)
    return FeatureSet(
        df.select(*passthrough_columns, sparse_vector.alias(FEATURES)), layout
    )
