"""Operators to union the user tables and split the result into training and scoring rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, map_from_arrays

from tripcast.functions.values import column_named, array_literal
from tripcast.schemas import EXTRA_COLUMNS, TEST, TRAIN, USER_UPDATES


def pack_extra_columns(users: DataFrame) -> DataFrame:
    """Pack columns outside the declared schema, which must be numeric, into one map to avoid name collisions."""
    extra_names = [
        name
        for name, dtype in users.dtypes
        if name not in USER_UPDATES.names and not dtype.startswith("map")
    ]
    if not extra_names:
        return users
    values = array(*(column_named(name).cast("double") for name in extra_names))
    declared_names = (name for name in users.columns if name not in extra_names)
    return users.select(
        *declared_names,
        map_from_arrays(array_literal(extra_names, "string"), values).alias(
            EXTRA_COLUMNS
        )
    )


def union_users(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union train and test users by column name, applying `pack_extra_columns` and prepending a `split` column."""
    train = pack_extra_columns(train).select(lit(TRAIN).alias("split"), "*")
    test = pack_extra_columns(test).select(lit(TEST).alias("split"), "*")
    return train.unionByName(test, allowMissingColumns=True)


def filter_labelled(users: DataFrame) -> DataFrame:
    """Return the rows of the training split."""
    return users.filter(col("split") == TRAIN)


def to_score(users: DataFrame) -> DataFrame:
    """Return the rows of the test split, excluding ids that already have a label in the training split."""
    return users.filter(col("split") == TEST).join(
        filter_labelled(users).select("id"), "id", "left_anti"
    )
