"""Feature definitions, layout fitting and user encoding for the destination model.

The layout is fitted first, from the users and the aggregated activity log, shuffling only distinct values. Encoding
needs no other fitted state, so the same functions serve training, batch scoring and streaming.
"""

import itertools
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count_if,
    explode,
    map_keys,
    max_by,
    struct,
)

from tripcast.functions.naming import short_name
from tripcast.functions.values import array_literal, present
from tripcast.operators.activity import (
    DEVICE_COLUMNS,
    SECONDS_COLUMNS,
    ActivityAggregates,
    device_features,
)
from tripcast.operators.cleaning import (
    AGE_BOUNDS,
    calendar_features,
    clean,
    fill_missing_affiliate,
)
from tripcast.operators.layout import COUNT, FLAG, MAX_FEATURES, NUMBER, Feature, Layout
from tripcast.operators.small import collect_at_most
from tripcast.operators.vectors import (
    FEATURES,
    merge_vectors,
    assemble_vectors,
    with_vector,
)
from tripcast.operators.vocabulary import PAIR_COLUMNS, distinct_values, melt
from tripcast.schemas import (
    ACTION_COLUMNS,
    CATEGORICAL_COLUMNS,
    EXTRA_COLUMNS,
    LABEL,
    TEST,
    TRAIN,
)
from tripcast.sources.versions import VERSION

ACTIVITY_COLUMNS = (*SECONDS_COLUMNS, *DEVICE_COLUMNS, *ACTION_COLUMNS)

_FLAG_COLUMNS = (*CATEGORICAL_COLUMNS, *DEVICE_COLUMNS)
_FEATURE_KINDS = dict.fromkeys(_FLAG_COLUMNS, FLAG) | dict.fromkeys(
    ACTION_COLUMNS, COUNT
)


def fit_one_hot_layout(users: DataFrame) -> Layout:
    """Fit a layout with one flag per non-null value of each categorical user column."""
    return Layout.fit(distinct_values(users, CATEGORICAL_COLUMNS), _FEATURE_KINDS)


def fit_activity_layout(activity: ActivityAggregates) -> Layout:
    """Fit a layout with top-device seconds, a flag per observed top device and a count per action value."""
    return Layout.fit(_activity_pairs(activity), _FEATURE_KINDS).with_numbers(
        SECONDS_COLUMNS
    )


def fit_layout(
    users: DataFrame,
    activity: ActivityAggregates,
    age_bounds: Sequence[float] = AGE_BOUNDS,
    calendar: Iterable[str] = (),
) -> Layout:
    """Fit a layout of raw user and activity features, followed by the users' extra numeric columns.

    An extra column whose name collides with a feature or a reserved column gets a suffix: -2, -3...
    """
    min_age, max_age = age_bounds
    if not min_age < max_age:
        raise ValueError(
            f"The lower age bound must lie below the upper one: {age_bounds}"
        )
    pairs = distinct_values(fill_missing_affiliate(users), CATEGORICAL_COLUMNS).union(
        _activity_pairs(activity)
    )
    base_layout = Layout.fit(pairs, _FEATURE_KINDS).with_numbers(
        [*(calendar or calendar_features()), *SECONDS_COLUMNS]
    )
    features = [Feature("age", NUMBER, "age", bounds=[min_age, max_age]), *base_layout]
    used_names = {
        "split",
        "id",
        "copy_no",
        LABEL,
        VERSION,
        *(feature.name for feature in features),
    }
    for column in _extra_column_names(users):
        candidates = itertools.chain(
            [column], (f"{column}-{suffix}" for suffix in itertools.count(2))
        )
        features.append(
            Feature(
                next(name for name in candidates if name.lower() not in used_names),
                NUMBER,
                EXTRA_COLUMNS,
                column,
            )
        )
        used_names.add(features[-1].name.lower())
    return Layout(features)


def category_value_counts(users: DataFrame) -> DataFrame:
    """Count rows per categorical value and split, and find each value's `first_row` (train before test, then by id)."""
    is_test = col("split") == TEST
    return (
        melt(fill_missing_affiliate(users), CATEGORICAL_COLUMNS, ["split", "id"])
        .groupBy(*PAIR_COLUMNS)
        .agg(
            F.min(struct(is_test, "id")).alias("first_row"),
            count_if(col("split") == TRAIN).alias("train_rows"),
            count_if(is_test).alias("test_rows"),
        )
    )


def fit_short_name_layout(values: DataFrame) -> Layout:
    """Fit one flag per short name from distinct (column_name, value, first_row) rows, sorted by name.

    Short names can collide. The value from the last column wins, with ties broken by the latest `first_row`.
    The other values get no flag.
    """
    column_order = array_position(
        array_literal(_FLAG_COLUMNS, "string"), col("column_name")
    )
    owner = max_by(
        struct(*PAIR_COLUMNS), struct(column_order, "first_row", "value")
    ).alias("owner")
    owners = values.groupBy(
        short_name(col("column_name"), col("value")).alias("name")
    ).agg(owner)
    return Layout(
        sorted(
            Feature(row.name, FLAG, *row.owner)
            for row in collect_at_most(owners, MAX_FEATURES, "flags")
        )
    )


def with_short_flag_names(
    layout: Layout, users: DataFrame, activity: ActivityAggregates
) -> Layout:
    """Return the layout with its user and device flags replaced by those from `fit_short_name_layout`."""
    device_values = device_features(activity.leading).filter(present("value"))
    devices = device_values.groupBy(*PAIR_COLUMNS).agg(F.min("id").alias("first_row"))
    non_flag_features = (feature for feature in layout if feature.kind != FLAG)
    return Layout(
        [
            *non_flag_features,
            *fit_short_name_layout(category_value_counts(users)),
            *fit_short_name_layout(devices),
        ]
    )


def encode_users(
    users: DataFrame,
    layout: Layout,
    keep: Sequence[str],
    calendar: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Clean raw users with the layout's age bounds and return the `keep` columns plus the feature vector."""
    calendar = dict(calendar or calendar_features())
    cleaned = clean(
        users,
        next((feature.bounds for feature in layout if feature.bounds), AGE_BOUNDS),
    )
    columns = {"age", *calendar, *CATEGORICAL_COLUMNS} | (
        {EXTRA_COLUMNS} & set(users.columns)
    )
    return with_vector(cleaned.withColumns(calendar), layout, columns).select(
        *keep, FEATURES
    )


def encode_activity(activity: ActivityAggregates, layout: Layout) -> DataFrame:
    """Build one feature vector per id from its action counts and top devices. Tied devices set multiple flags."""
    return assemble_vectors(
        activity.counts.unionByName(device_features(activity.leading)), "id", layout
    )


def join_activity(
    users: DataFrame, activity: DataFrame, how: str = "left"
) -> DataFrame:
    """Merge activity features into each user's vector. An inner join keeps only users with activity."""
    joined = users.join(activity.withColumnRenamed(FEATURES, "_activity"), "id", how)
    added_columns = (name for name in activity.columns if name not in users.columns)
    return joined.withColumn(
        FEATURES, merge_vectors(col(FEATURES), col("_activity"))
    ).select(*users.columns, *added_columns)


def _activity_pairs(activity: ActivityAggregates) -> DataFrame:
    devices = (
        device_features(activity.leading).select(*PAIR_COLUMNS).filter(present("value"))
    )
    return activity.counts.select(*PAIR_COLUMNS).union(devices).distinct()


def _extra_column_names(users: DataFrame) -> list[str]:
    if EXTRA_COLUMNS not in users.columns:
        return []
    names = users.select(explode(map_keys(EXTRA_COLUMNS))).distinct()
    return sorted(
        name for (name,) in collect_at_most(names, MAX_FEATURES, "further columns")
    )
