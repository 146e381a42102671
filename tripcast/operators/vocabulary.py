"""Operators to extract the distinct values of categorical columns and assign each a unique feature name."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, concat_ws, row_number, when

from tripcast.functions.naming import full_name

PAIR_COLUMNS = ("column_name", "value")


def melt(
    rows: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `columns` into (column_name, value) rows, cast to string so that one pass covers all columns."""
    return rows.unpivot(
        list(keep),
        [col(name).cast("string").alias(name) for name in columns],
        *PAIR_COLUMNS
    )


def distinct_values(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct (column_name, value) pairs, excluding null values."""
    return melt(rows, columns).distinct().filter(col("value").isNotNull())


def with_feature_names(pairs: DataFrame) -> DataFrame:
    """Add a unique `name` to distinct (column_name, value) pairs.

    Colliding names get the suffixes -2, -3... in (column, value) order, nulls last. A slug never contains a
    hyphen, so a suffixed name cannot collide with another value's name.
    """
    name_window = Window.partitionBy("name").orderBy(
        "column_name", asc_nulls_last("value")
    )
    suffix = row_number().over(name_window)
    named_pairs = pairs.withColumn("name", full_name(col("column_name"), col("value")))
    return named_pairs.withColumn(
        "name", concat_ws("-", "name", when(suffix > 1, suffix.cast("string")))
    )
